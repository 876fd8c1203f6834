"""Native column expressions, evaluated row by row in the JVM."""
