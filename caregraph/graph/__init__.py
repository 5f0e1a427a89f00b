"""The property graph: node labels, link types, table storage and traversal."""
