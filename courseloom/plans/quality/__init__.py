"""Data quality checks for incoming documents and stored tables."""
