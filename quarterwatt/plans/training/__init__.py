"""Jobs that build, split and scale training tables."""
