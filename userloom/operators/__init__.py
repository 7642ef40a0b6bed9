"""DataFrame transforms: cleansing, change feed, profiling."""
