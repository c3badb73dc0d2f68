"""Jobs that write to the warehouse: ingestion, the daily close, refreshes, certification and audit evidence."""
