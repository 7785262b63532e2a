"""Column expressions. All use only built-in Spark functions, except those for hexagonal grid cells."""
