"""Readers and writers for tables, listing exports and reports."""
