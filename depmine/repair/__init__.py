"""Enforce dependencies by quarantining rows, updating cells, filling nulls and normalizing tables."""
