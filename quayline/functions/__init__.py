"""Column expressions. All run natively in the JVM except Unicode normalization."""
