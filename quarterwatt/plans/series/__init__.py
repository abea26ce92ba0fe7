"""Jobs that align time series and compute window features over them."""
