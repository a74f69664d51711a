"""Readers for tables and uploads, and writers for job outputs."""
