"""Column expressions: date parsing, flags and exponential smoothing."""
