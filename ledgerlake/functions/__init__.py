"""Column expressions for cleaning spreadsheet text and deriving plan features.

Everything here returns a :class:`pyspark.sql.Column` built from built-in functions, so it runs inside
whole-stage code generation with no Python on the executors.
"""
