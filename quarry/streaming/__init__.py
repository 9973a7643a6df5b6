"""Structured Streaming loaders that survive stops, restarts and replays."""
