"""Column expressions built from Spark's JVM functions (no Python in the hot path)."""
