"""Column expressions used by the operators: time arithmetic, line parsing and formatting."""
