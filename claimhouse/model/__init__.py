"""Transformations from source data to warehouse tables: the star schema and the claim ledger."""
