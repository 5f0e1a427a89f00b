"""Models trained on historical records and applied to later ones."""
