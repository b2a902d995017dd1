"""Column expressions shared by every job: label parsing, ids, money and rounding."""
