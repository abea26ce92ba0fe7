"""Feature engineering on price histories, shared by training and serving."""
