"""Reporting queries over the data marts."""
