"""Insurance policy and claims analytics on PySpark, from file ingestion to reporting."""
