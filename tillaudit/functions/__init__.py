"""Column expressions shared by the operators: missing values, numbers, text, dates, keys."""
