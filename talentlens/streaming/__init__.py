"""Structured Streaming jobs: continuous ingest of postings with checkpointed upserts."""
