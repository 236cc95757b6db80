"""Column expressions for the shop's business rules, shared by batch and streaming jobs."""
