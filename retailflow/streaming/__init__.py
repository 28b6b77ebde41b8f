"""Structured Streaming jobs that incrementally update a store as feed files arrive."""
