"""Readers of the catalog tables, the bulk-download lines and bulk JSON files."""
