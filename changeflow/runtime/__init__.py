"""What jobs need from the cluster: a session, settings, shared folders and working space."""
