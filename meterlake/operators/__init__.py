"""DataFrame transformations with configurable thresholds and column names."""
