"""DataFrame-to-DataFrame operators: staging, merges, joins, aggregates, analytics."""
