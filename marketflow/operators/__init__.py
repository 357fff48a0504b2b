"""DataFrame operators: parsing, joins, policies and analytics over market data."""
