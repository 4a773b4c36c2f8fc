"""Structured Streaming jobs that clean incoming files and monitor dependencies on the live feed."""
