"""Column expressions over message text and the literal rules they follow."""
