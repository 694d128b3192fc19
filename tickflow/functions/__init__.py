"""Column expressions for timestamps, numbers, IDs, JSON values, Avro payloads and log lines."""
