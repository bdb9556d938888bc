"""Structured Streaming ingestion: file and topic sources, checkpointed sinks."""
