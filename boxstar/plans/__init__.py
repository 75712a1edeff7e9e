"""Warehouse storage and the end-to-end jobs built from the operators."""
