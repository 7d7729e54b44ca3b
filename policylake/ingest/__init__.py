"""Ingest delivered policy and claim files into the raw layer."""
