"""Structured Streaming jobs that incrementally update marts and cards as source data arrives."""
