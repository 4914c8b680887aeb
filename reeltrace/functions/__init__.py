"""Row-level rules as Spark SQL expressions. Each function takes and returns SQL strings."""
