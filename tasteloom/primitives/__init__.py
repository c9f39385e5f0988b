"""Skew-resistant join, ordering and search primitives."""
