"""Jobs that detect, diagnose and revert bad writes."""
