"""Generic DataFrame operators that take column names and are independent of telecom log schemas."""
