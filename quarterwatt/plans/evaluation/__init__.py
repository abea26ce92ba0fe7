"""Jobs that measure how well baselines and models predict the settled price."""
