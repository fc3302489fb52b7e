"""Reusable DataFrame operators: ranking, sketches, joins."""
