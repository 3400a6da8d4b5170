"""Structured Streaming jobs with checkpointed keyed state and idempotent,
restartable sinks."""
