"""Column expressions for IP addresses, JSON records and timestamps, using only Spark built-ins."""
