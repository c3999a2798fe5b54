"""Whole jobs over a folder of tables: each function takes a session and the
folder holding ``<name>.parquet`` tables and returns its result DataFrame."""
