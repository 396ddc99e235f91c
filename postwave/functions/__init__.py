"""Column expressions shared by the operators. All run inside Spark's code generation."""
