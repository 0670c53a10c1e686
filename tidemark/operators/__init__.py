"""DataFrame -> DataFrame operators. Each is built from Spark's own expressions and shuffles."""
