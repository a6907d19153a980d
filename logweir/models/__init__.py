"""Models trained on request logs and the site inventory."""
