"""Streaming jobs: header rows read from landing folders with Structured Streaming."""
