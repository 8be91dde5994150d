"""Sources and sinks for documents and catalogue tables."""
