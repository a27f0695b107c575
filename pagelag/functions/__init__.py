"""Column expressions for dates, dump literals, file names, request parameters and JSON values."""
