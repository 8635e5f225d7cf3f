"""Readers for input tables and CSV deliveries."""
