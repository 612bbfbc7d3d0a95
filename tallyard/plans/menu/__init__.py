"""Food preferences, recipe tags and recipe recommendations."""
