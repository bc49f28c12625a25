"""Column expressions and scalar maths shared by the operators."""
