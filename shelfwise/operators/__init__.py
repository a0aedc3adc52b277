"""Reusable DataFrame transformations for building the recommenders."""
