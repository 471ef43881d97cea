"""Readers for the input tables and parsers for the raw JSON responses they contain."""
