"""Structured Streaming jobs over the item change feed and the export."""
