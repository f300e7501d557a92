"""Structured Streaming jobs: quote bars, sector indices, alerts and order monitoring."""
