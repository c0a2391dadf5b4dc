"""Structured Streaming jobs: request ingestion and scoring, running survey reports."""
