"""Models trained on enriched events. Each returns its output rows and evaluation metrics.

Models that take a ``cutoff`` train on events before that date and are evaluated on the rest.
"""
