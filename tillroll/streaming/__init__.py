"""Structured Streaming jobs: feed files arriving in a landing folder, processed incrementally."""
