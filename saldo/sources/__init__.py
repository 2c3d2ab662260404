"""Readers and writers for warehouse tables, the audit log and delimited text files."""
