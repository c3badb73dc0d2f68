"""Daily reconciliation of finalized merchant settlements against the general ledger, built on Spark."""
