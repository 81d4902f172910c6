"""Readers and writers: stored tables, the Kafka topic, text folders and stats tables."""
