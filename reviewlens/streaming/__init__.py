"""Structured Streaming jobs: continuous ingest of landing files and running
aggregates over arriving reviews, all restartable from their checkpoints."""
