"""DataFrame-to-DataFrame operators: ingest, text, indexes, reports and analytics."""
