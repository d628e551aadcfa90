"""Operators for preparing training data: filtering, deduplication, scoring, packing and archives."""
