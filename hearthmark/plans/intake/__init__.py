"""Listing ingestion and export: parsing, auditing, enriching and exporting."""
