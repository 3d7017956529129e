"""Structured Streaming sinks and runners."""
