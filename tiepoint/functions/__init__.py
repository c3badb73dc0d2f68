"""Column expressions shared by all jobs: evidence hashes, monetary amounts and timezone-naive timestamps."""
