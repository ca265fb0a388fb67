"""Dashboard reports and ad hoc queries over the tables."""
