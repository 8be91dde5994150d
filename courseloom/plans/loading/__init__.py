"""Normalise documents into the twelve relational tables."""
