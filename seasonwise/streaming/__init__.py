"""Incremental jobs: keyed latest-wins tables and Structured Streaming over load files."""
