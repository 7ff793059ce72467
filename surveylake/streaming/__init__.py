"""Structured Streaming jobs: exactly-once appends and stateful counts that survive restarts."""
