"""Models trained on traffic data to keep the exclusion rules and capacity plans up to date."""
