"""DataFrame to DataFrame steps: staging, enrichment, joins, aggregates, ranks, latest records,
history, merge, checks and quarantine."""
