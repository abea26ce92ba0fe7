"""Readers for the stored tables, delivered CSV files and the live price feed."""
