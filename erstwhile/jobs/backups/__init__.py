"""Jobs that take, restore and audit backups."""
