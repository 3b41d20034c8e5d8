"""Column expressions for text fields, message serialization and UTC times, using only built-in Spark functions."""
