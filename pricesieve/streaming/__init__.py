"""Structured Streaming queries that incrementally update tables as candles and responses arrive."""
