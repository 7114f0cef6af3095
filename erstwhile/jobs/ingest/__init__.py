"""Jobs that ingest change feeds, intake batches and unversioned tables into versioned tables."""
