"""Readers: landed tables and streams, word lists, tracked terms, raw feed lines."""
