"""Column expressions shared by the warehouse transformations. All run natively in the JVM."""
