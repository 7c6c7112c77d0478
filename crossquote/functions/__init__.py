"""Column expressions for timestamps, numbers, tickers and JSON. All of them run inside the JVM."""
