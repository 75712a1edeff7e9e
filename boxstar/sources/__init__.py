"""Readers and parsers for the raw inputs of the warehouse."""
