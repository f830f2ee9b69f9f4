"""Incremental (Structured Streaming) versions of the review load and the listing feed."""
