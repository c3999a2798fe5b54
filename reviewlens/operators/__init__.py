"""Relational operators over review and product DataFrames."""
