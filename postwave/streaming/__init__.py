"""Structured Streaming: topic sources, sinks and the long-running jobs."""
