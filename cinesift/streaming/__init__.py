"""Streaming of cinesift."""
