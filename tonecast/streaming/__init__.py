"""Structured Streaming jobs: review upserts, daily counts and request scoring."""
