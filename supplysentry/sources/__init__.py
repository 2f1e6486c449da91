"""Readers of the monitoring inputs and of CSV extracts."""
