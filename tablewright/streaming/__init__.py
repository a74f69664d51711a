"""Streaming scoring and monitoring."""
