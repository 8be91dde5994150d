"""Validation, flattening and search for the delivered JSON documents."""
