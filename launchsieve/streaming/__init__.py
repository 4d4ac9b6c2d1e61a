"""Structured Streaming jobs: landing the feed, first-arrival windows, store documents, history, ingest."""
