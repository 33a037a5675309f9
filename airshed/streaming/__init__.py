"""Structured Streaming upkeep of the raw table and the city roll-ups."""
