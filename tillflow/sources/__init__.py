"""Data sources: topics, SQL databases, polled tables and text files."""
