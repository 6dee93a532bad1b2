"""Reusable DataFrame transformations for the warehouse jobs."""
