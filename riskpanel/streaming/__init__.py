"""Structured Streaming jobs: continuous statement ingest and continuous consensus vote counts."""
