"""Streaming jobs that update store tables as files arrive."""
