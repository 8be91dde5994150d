"""Routine listings for catalogue administrators. Each is a small standalone job."""
