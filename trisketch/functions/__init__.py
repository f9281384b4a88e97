"""Column expressions for hashing, line parsing and basic statistics."""
