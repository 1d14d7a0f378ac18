"""Reusable DataFrame operators: validation, current state, name resolution, ranking."""
