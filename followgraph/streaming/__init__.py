"""Structured Streaming consumers built on the batch operators."""
