"""Streaming jobs: continuous ingest, running counts, open loans, checkout and address upserts."""
