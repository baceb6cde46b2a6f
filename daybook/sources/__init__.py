"""Readers and writers for source records, raw files and warehouse tables."""
