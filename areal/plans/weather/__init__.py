"""Daily weather ingestion and reports."""
