"""DataFrame operators: parsing, aggregation, joins, ordering, sampling, cells, sketches."""
