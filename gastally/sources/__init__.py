"""Readers for invoice files and the reference data they are audited against."""
