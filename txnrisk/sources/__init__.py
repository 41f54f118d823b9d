"""Where data comes from and goes to: the landing zone, lakehouse tables, generated data."""
