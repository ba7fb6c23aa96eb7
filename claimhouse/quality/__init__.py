"""Source and warehouse data quality checks. Findings are returned as rows and never fail a load."""
