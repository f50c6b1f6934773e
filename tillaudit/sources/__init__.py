"""Readers for the sales feeds, the market configuration and the audit rule sheet."""
