"""Operational views updated incrementally from the change streams. None of them is the system of record."""
