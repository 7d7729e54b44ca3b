"""Batch loads between layers: raw to validated, and validated to the star schema."""
