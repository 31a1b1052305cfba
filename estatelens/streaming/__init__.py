"""Structured Streaming jobs over the advert change feed."""
