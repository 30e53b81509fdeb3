"""Structured Streaming jobs: the consumer, its monitor and standalone detectors."""
