"""Checks and jobs composed from operators."""
