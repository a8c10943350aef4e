"""Column functions built from Spark SQL expressions: bytes, times, text, NULL markers."""
