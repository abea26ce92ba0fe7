"""Distributed training and inference for regression models."""
