"""Structured Streaming jobs that drop nothing for lateness.

Clients send events a week late or with clocks that are years ahead, so any watermark would lose
some. These jobs keep their state in a compacted Parquet ledger, of which a batch reads only its own
keys, rather than in a state store that could never evict.

Each has a method ``apply(batch, load)`` that is safe to repeat, and the stream's checkpoint gives a
repeated batch the same rows and number: together, exactly once.
"""
