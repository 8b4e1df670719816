"""DataFrame steps: scoring, single-pass multi-topic routing, skew-aware position operators, retries."""
