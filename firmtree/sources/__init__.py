"""Readers and writers for input tables, feed responses, mapping files and stored outputs."""
