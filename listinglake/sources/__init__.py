"""Listing data sources: document stores, message topics and exported tables."""
