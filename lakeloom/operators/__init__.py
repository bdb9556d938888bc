"""DataFrame operators: columns, cleaning, joins, aggregates, windows, sets and quality."""
