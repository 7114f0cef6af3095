"""Jobs that update and delete rows of a versioned table."""
