"""Column expressions for strings, dates, codes and monetary amounts. All of them run inside the JVM."""
