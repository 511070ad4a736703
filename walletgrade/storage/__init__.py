"""Storage layer for published tables, CSV files and scratch space."""
