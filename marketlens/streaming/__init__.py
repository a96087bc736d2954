"""Structured Streaming jobs: keyed order upserts and incrementally maintained reports."""
