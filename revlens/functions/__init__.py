"""Column-expression helpers; all run as native Spark expressions."""
