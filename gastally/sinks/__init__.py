"""Output tables with idempotent writes."""
