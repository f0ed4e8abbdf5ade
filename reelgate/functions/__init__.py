"""Column expressions for time arithmetic, headers, partitioning and serialisation formats."""
