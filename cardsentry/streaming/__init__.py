"""Structured Streaming jobs: card-hour alerts, rule scoring, model scoring."""
