"""Sources of cinesift."""
