"""Column expressions composed of Spark built-ins, so they run in generated JVM code."""
