"""Transformations from raw change logs to the tie-out: staging, subledger, merchant history and reconciliation."""
