"""Readers for alert tables, export files, SIEM pages and endpoint lines."""
