"""Plan which candidates to validate against the data. This package handles only column names, never rows."""
