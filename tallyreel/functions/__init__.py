"""Column expressions that use only built-in Spark functions and are ANSI-safe for any input."""
