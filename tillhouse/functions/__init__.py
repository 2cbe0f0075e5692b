"""Column expressions that use only Spark built-in functions, so all evaluation stays in the JVM."""
