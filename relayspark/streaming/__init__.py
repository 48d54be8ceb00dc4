"""Structured Streaming: the relay, stream decoding, live replicas and monitors."""
