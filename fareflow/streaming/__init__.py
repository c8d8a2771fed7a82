"""Structured Streaming jobs over the fare message topic, with durable state."""
