"""Structured Streaming versions of the canceled-orders load."""
