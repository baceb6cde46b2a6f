"""Column expressions shared by the operators, for timestamps, text, JSON and rows."""
