"""Clickstream analytics on the website's raw click log."""
