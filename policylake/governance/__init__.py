"""Role-based column masking and row-level security by region.

These views are meant to be enforced by a serving layer. Reading the Parquet files directly
bypasses them, so the files must also be protected by storage-level access control.
"""
