"""Readers of the warehouse inputs: Parquet tables and raw JSON deliveries."""

from playmart.sources.tables import read_table

__all__ = ["read_table"]
