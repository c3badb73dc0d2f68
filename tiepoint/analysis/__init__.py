"""Exception analysis and balance reporting, with drill-down from the tie-out to individual records."""
