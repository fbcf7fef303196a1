"""Models that estimate values that are missing or unresolved in the exports."""
