"""Spark MLlib models for claim severity, cancellation, expected premium and customer segments."""
