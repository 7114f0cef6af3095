"""Resumable streaming jobs that incrementally update stored tables."""
