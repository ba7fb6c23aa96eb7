"""Models trained on historical claims: payments, admission types, volumes, segments and anomalies."""
