"""Maintenance jobs that validate, purge, restructure and report on versioned tables."""
