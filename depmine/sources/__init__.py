"""Read tables and raw files, and write results."""
