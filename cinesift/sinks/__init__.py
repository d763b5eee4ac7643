"""Sinks of cinesift."""
