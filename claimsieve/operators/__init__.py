"""Audit steps implemented as DataFrame transformations."""
