"""Column expressions shared by the jobs. All are Spark built-ins except
:func:`cratekit.functions.text.canonical_name`, a vectorized pandas UDF."""
