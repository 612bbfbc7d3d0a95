"""User engagement and retention analytics for the database service."""
