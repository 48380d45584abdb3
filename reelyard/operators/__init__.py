"""Domain-agnostic DataFrame operators that take the columns to operate on as arguments."""
