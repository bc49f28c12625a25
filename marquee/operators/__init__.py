"""Schema-generic DataFrame operators; each takes column names as arguments."""
