"""Data quality checks: key integrity, feed drift, anomalous rows and identity resolution."""
