"""Structured Streaming jobs: news sentiment, minute polls and request counts."""
