"""Generic DataFrame operators: deterministic ranking, membership joins, version
merges, exact per-group quantiles and connected components."""
