"""Structured Streaming jobs: incremental enrichment with late data, keyed-state
pairing and timeouts, running reports, and keyed upserts."""
