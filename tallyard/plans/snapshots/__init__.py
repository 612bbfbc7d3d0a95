"""Daily metric snapshots and billing plan history for the database service."""
