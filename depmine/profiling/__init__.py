"""Data profiling ahead of dependency discovery: column profiles, estimates and samples."""
