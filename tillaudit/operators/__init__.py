"""Audit operators: row, key and reference checks, table profile, gaps, dormancy, trends."""
