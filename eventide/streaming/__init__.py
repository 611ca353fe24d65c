"""Structured Streaming jobs: ingest, stateful counts and the event application."""
