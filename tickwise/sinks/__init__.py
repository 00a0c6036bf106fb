"""Writers for results, log lines, cache entries and quarantines."""
