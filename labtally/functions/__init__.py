"""Column expressions: string predicates, exact arithmetic, calendar logic and display formatting."""
