"""Reports, estimates and models built on table history."""
