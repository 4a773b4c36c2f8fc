"""Validate given dependencies, measure their error, and identify the violating groups and rows."""
