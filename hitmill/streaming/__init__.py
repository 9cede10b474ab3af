"""Structured Streaming jobs that keep stored tables up to date and recover from restarts."""
