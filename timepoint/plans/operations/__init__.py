"""Observed service metrics derived from the ping archive."""
