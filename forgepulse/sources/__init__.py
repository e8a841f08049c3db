"""Readers for the raw input tables and the JSON payloads inside them."""
