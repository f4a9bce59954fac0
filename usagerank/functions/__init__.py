"""Column expressions for parsing packed times and tab-separated lines."""
