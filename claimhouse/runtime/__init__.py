"""What jobs need from the cluster: a session, its file systems and shared scratch space."""
