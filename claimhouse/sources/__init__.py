"""Source table readers and table storage."""
