"""Idempotent writers that can be rerun without losing or duplicating rows."""
