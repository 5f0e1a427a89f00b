"""Domain-agnostic DataFrame operators that tolerate heavily skewed keys."""
