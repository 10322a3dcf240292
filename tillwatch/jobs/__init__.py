"""End-to-end jobs. Each reads its input, writes its outputs and returns the main result table."""
