"""Column expressions for text, numbers, dates, names and payloads. All of them run in the JVM."""
