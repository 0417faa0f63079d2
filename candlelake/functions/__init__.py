"""Column expressions shared by the operators: JSON parsing, lenient casts and UTC time arithmetic."""
