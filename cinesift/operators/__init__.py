"""Operators of cinesift."""
