"""Whole jobs over a folder of tables, and their command-line entry points."""
