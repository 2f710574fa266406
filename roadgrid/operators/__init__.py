"""DataFrame -> DataFrame operators: spatial placement, enrichment, reports."""
