"""Relational and document-based versions of the five standard reports, and their comparison."""
