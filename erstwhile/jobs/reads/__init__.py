"""Jobs that run point-in-time and time-range queries on versioned tables."""
