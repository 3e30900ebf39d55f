"""DataFrame -> DataFrame operators: ingest, enrichment, window metrics, quality and report."""
