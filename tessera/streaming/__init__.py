"""Structured Streaming jobs over file streams, with checkpoints and idempotent sinks."""
