"""Structured Streaming jobs, replayable sources and per-batch publishing sinks."""
