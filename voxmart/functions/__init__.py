"""Column expressions for the warehouse's business rules. Except for the decoding UDF, all are JVM built-ins."""
