"""Streaming: the micro-batch router, sinks, bounded-state de-duplication and event-time windows."""
