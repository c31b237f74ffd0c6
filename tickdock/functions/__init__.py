"""Column expressions for strict JSON parsing, numeric conversions and UTC time arithmetic."""
