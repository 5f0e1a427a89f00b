"""Build a patient knowledge graph from health-record exports and analyse it with Spark."""

__version__ = "0.1.0"
