"""Column expressions shared by the operators: calendar, money, ids and seeded draws."""
