"""Column expressions. All are built-in Spark SQL functions, so they stay in
generated code and never call into Python per row."""
