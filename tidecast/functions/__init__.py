"""Column expressions for missing values, names, dates and CSV fields. All run natively in the JVM."""
