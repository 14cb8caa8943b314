"""Column expressions: every function takes and returns ``pyspark.sql.Column`` objects, so each
one compiles into Spark's generated code and never runs Python per row."""
