"""Readers for the lending protocol's exports. All use explicit schemas, with no schema inference."""
