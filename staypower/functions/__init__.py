"""Column expressions for the business rules shared by batch and streaming jobs."""
