"""Column expressions for parsing text, dates, identifiers and amounts. All run in the JVM."""
