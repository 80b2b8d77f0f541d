"""Structured Streaming jobs that incrementally update scores and reports as files arrive."""
