"""Readers and decoders for raw API responses, stored tables and broker messages."""
