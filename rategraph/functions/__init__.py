"""Column expressions shared by the operators: built-in Spark SQL, plus one vectorised UDF."""

__all__ = [
]
