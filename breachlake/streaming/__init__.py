"""Structured Streaming jobs that incrementally update the model and its reports."""
