"""Structured Streaming jobs that apply raw drops as their files land."""
