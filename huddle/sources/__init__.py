"""Readers for the statistics tables, the landing folders and the catalog."""
