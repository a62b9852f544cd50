"""Structured Streaming versions of the jobs: continuous ingest, counts and top-N."""
