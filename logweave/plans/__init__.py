"""End-to-end jobs over the collector's tables."""
