"""Transit schedule feeds: ingestion, reports and stop access metrics."""
