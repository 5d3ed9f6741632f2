"""Readers for the project's tables and for raw CSV catalog files."""
