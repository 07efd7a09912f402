"""Ingestion of discovery pages and raw extracts into the cleaned film table."""
