"""DataFrame transformations.

Most take a *panel*: one row per `location` and `date`, with nulls for missing values. A station has
at most one row per day regardless of how many reports it sends, so windows and aggregations
partitioned by station are safe at any scale.
"""
