"""Reports on data quality, heuristic baselines and courier operations."""
