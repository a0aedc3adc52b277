"""Readers and validators for the typed tables and the raw text files."""
