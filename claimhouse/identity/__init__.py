"""Entity resolution for accounts, ids and names that refer to the same person or insurer."""
