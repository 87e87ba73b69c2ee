"""Domain-agnostic DataFrame operators. Column names, keys and rules are passed as arguments."""
