"""Skew-tolerant DataFrame operators for keyed time series."""
