"""DataFrame-in, DataFrame-out operators of the subscriber analytics pipeline."""
