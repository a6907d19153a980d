"""Reports built from the request logs and the site inventory."""
