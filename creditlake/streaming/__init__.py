"""Checkpointed Structured Streaming pipelines."""
