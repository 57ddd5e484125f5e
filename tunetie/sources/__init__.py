"""Readers and writers for input tables, delimited files, staged data and merged tables."""
