"""Structured Streaming jobs over delivered ride rows, corrections and station changes."""
