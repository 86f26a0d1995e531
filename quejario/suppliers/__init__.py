"""Supplier analytics: complaint history, entity resolution and peer similarity."""
