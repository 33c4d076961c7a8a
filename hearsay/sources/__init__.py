"""Readers for tables, feeds, directories and archive files."""
