"""Column expressions and small per-value helpers shared by the operators."""
