"""Connectors: declared table schemas, the table catalog and output sinks."""
