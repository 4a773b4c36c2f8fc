"""Store and analyse dependencies reported by earlier runs, across any number of datasets."""
