"""Column expressions that stay on the JVM (no Python UDFs)."""
