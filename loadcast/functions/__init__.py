"""Column expressions: time arithmetic, calendar features, strict text parsing, noise and geometry."""
