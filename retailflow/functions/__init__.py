"""Column expressions implementing the business rules for text, money, dates and raw fields."""
