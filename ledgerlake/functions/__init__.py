"""Column expressions used across the library; all run inside the JVM except
``text.casefold`` which needs Python's full Unicode case folding."""
