"""Readers for the raw feeds: export tables, CSV files, workbooks and landing folders."""
