"""DataFrame -> DataFrame operators: routing, parsing, joins, grouping, ordering, profiling."""
