"""Structured Streaming jobs: broker and landing-file ingestion into bronze,
live admissions and occupancy, per-ward breach state, and alert delivery.

Every query writes through a checkpoint, so a stopped stream restarts where
it left off without losing or repeating input.
"""
