"""DataFrame-to-DataFrame operators: enrichment, metrics, quality rules, routing and topic reports."""
