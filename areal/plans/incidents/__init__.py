"""Police incidents: ingestion, monthly features, reports and audits."""
