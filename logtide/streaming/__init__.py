"""Structured Streaming jobs: topic to tiers, live views and running monitors."""
