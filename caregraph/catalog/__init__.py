"""Catalog of the loaded graph: node and link inventory, code dictionaries and place hierarchy."""
