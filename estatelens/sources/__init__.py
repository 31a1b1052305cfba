"""Reading the raw exports, cleaning them into listings, and publishing
result tables."""
