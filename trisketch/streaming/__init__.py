"""Structured Streaming jobs that can be stopped and resumed."""
