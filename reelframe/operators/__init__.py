"""Reusable DataFrame operators, independent of the catalogue's schema."""
