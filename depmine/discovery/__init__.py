"""Discover the dependencies that hold in a table."""
