"""Structured Streaming versions of the alert, blocklist and case jobs."""
