"""Column expressions that implement row-level logic and run natively in the JVM."""
