"""Column expressions for exact money arithmetic, NTZ timestamps, and log and field parsing."""
