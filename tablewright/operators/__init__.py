"""Standalone DataFrame analyses and transformations."""
