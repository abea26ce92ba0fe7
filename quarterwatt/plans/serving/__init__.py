"""Jobs that predict the next quarter-hour and publish the result."""
