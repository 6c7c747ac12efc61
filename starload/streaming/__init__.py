"""Structured Streaming jobs that resume from checkpoints and process each row exactly once."""
