"""Plans of cinesift."""
