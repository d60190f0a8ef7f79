"""Readers of landed data: Parquet tables, JSON envelopes, GML, archives, CSV seeds."""
