"""Incremental jobs: keyed stores with idempotent upserts, fed by Structured Streaming."""
