"""Readers for deliveries and object listings."""
