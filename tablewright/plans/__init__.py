"""End-to-end workflows that chain operators and models."""
