"""What jobs need from the cluster: a session, a shared folder and concurrent submission."""
