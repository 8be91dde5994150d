"""Maintenance operations that an insert-only load cannot perform, plus document export."""
