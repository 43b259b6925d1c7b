"""Listing business logic as DataFrame transformations. Nothing in this package modifies stored data."""
