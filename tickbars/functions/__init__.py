"""Column expressions. Each takes column names or SQL text and is evaluated inside the JVM."""
