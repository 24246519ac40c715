"""Analysis of each region's weekly time series.

Every analysis first aggregates the feed to one row per region and week, using partial aggregation
before the shuffle. Downstream window partitions and groups are therefore bounded by the number of
calendar weeks, even when the input is skewed by region.
"""
