"""Column expressions for monetary amounts, timestamps, delivery measures and text."""
