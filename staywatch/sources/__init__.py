"""Data sources and sinks: text logs, Parquet tables, Kafka and stored topics."""
