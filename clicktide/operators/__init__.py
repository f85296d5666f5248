"""DataFrame-to-DataFrame transformations.

Operators assume heavy skew: a single user, page, day or duplicated event may account for a third of
all rows. Rows are pre-aggregated before shuffles, and data that needs per-user ordering is first
split into time buckets, so rows per task are bounded by time range rather than traffic volume.
"""
