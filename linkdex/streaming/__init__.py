"""Structured Streaming jobs: continuous ingest, counts, term frequencies,
revision snapshots, search answering and index/rank refresh."""
