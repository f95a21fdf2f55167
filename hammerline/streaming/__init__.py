"""Incremental processing of landed feed pages and documents with Structured Streaming."""
