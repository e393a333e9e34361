"""Readers for the raw message tables and the search documents, and table sinks."""
