"""Column expressions and whole-table statistics shared by the operators."""
