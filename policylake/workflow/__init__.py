"""End-to-end pipelines from file ingestion to published reports, run once or continuously."""
