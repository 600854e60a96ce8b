"""Structured Streaming jobs that incrementally update stored tables as purchase files arrive."""
