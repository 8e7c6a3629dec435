"""Structured Streaming jobs. Each resumes from its checkpoint and processes newly arrived data."""
