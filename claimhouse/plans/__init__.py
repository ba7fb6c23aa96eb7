"""Multi-step jobs that modify stored tables: full loads, incremental refreshes and publishing."""
