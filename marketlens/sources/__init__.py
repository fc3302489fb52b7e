"""Readers for the raw tables and typed loaders over them."""
