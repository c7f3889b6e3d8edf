"""Typed table loaders, topic selection, Kafka settings and message sinks."""
