"""Structured Streaming versions of the detectors and visit counts."""
