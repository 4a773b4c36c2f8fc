"""Generic operators with no sensor-specific logic: multi-candidate scans, safe joins, graphs and percentiles."""
