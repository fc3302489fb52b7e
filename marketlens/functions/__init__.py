"""Column expressions that read raw text fields."""
