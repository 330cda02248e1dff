"""Column builders: each takes and returns :class:`pyspark.sql.Column`.

Everything here compiles to built-in Spark expressions, so it stays inside
whole-stage code generation and never calls Python per row.
"""
