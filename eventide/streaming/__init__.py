"""Structured Streaming pipelines. Each runs with a checkpoint so a restart
continues where the last committed micro-batch ended."""
