"""Data sources and sinks: Kafka topics, file directories and stored tables."""
