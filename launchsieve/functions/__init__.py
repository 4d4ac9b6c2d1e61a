"""Column expressions and reusable frame transforms shared by the operators."""
