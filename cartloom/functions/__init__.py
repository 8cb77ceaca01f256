"""Column expressions and exact arithmetic shared by the operators."""
