"""Models fitted with MLlib and bundled with their preprocessing."""
