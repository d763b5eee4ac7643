"""Functions of cinesift."""
