"""Column expressions: JSON log access, time parts, text tokens and labels."""
