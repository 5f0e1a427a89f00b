"""Extract the unmodified source records of a patient or encounter, for validating the graph."""
