"""Analyses of curricula and teaching."""
