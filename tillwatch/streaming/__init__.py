"""Structured Streaming jobs. All resume from a checkpoint and apply each batch exactly once."""
