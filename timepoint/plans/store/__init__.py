"""Delay storage and maintenance."""
