"""Readers and writers for the domain tables and delimited feeds."""
