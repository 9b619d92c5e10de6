"""What jobs need of the cluster: a session, its file system, and room for intermediate results."""
