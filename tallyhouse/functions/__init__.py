"""Column expressions for strings, numbers, dates, periods and CSV parsing. All run in the JVM."""
