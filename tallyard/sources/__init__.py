"""Readers for source tables and writers for reports, history tables and intermediate results."""
