"""Structured Streaming jobs: log landing, the live marts, alerts and trackers."""
