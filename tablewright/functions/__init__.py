"""Shared helpers for SQL expressions, schemas, feature vectors and distributions."""
