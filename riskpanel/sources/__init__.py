"""Readers for the panel's tables and prediction files."""
