"""Column-level building blocks: conversions of raw text into typed values."""
