"""Structured Streaming jobs: incident summaries kept current, and API page ingest."""
