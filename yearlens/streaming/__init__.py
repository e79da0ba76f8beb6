"""Incremental jobs on Structured Streaming, restartable from their checkpoints."""
