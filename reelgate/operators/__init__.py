"""Reusable DataFrame transformations, centred on one-to-one pairing."""
