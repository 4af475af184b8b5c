"""Column expressions shared by the operators: periods, change flags, windows."""
