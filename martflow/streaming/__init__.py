"""Structured Streaming jobs: landing folders in, idempotent folders and served tables out."""
