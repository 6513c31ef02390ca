"""Lazy DataFrame transformations. None of them reads, writes or collects data."""
