"""Spark SQL expression builders. They take and return SQL strings, evaluated only in the JVM."""
