"""Domain-independent distributed operators for joins, ranking, sets and graphs."""
