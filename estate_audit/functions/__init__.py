"""Column expressions for names, numbers, dates, usage strength and embedded JSON or CSV."""
