"""Column expressions. All use built-in Spark functions, so evaluation stays in the JVM."""
