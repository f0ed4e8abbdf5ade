"""Readers that turn landed tables, landing folders and Kafka topics into typed records."""
