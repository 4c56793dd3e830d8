"""Column expressions shared by the operators, and NumPy routines for their per-group solvers."""
