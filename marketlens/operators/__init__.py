"""DataFrame operators: cleaning, joins, reports, funnels, scoring and run history."""
