"""Avro message schemas: the bundled envelope schema, Spark type mappings and the schema registry."""
