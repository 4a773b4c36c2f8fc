"""Learn tolerances, lookup tables, dependency rankings and cell error probabilities from data."""
