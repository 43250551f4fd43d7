"""Readers for ridership deliveries and the stored service responses."""
