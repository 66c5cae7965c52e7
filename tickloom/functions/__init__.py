"""Column expressions for timestamps, prices and symbols. All run in the JVM, without Python UDFs."""
