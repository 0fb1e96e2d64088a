"""Structured Streaming versions of the 15-minute buckets, day counters and live alerts."""
