"""Table-level operators: parsing, projections, aggregates, joins, sinks."""
