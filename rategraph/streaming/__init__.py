"""Structured Streaming versions of the key-value store and the component labeling."""
