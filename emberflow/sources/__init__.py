"""Readers: landed tables, the reading-line parse rule and topic records."""
