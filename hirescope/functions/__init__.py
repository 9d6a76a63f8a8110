"""Column expressions for posting fields. All of them run natively in the JVM."""
