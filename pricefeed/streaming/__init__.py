"""Structured Streaming loads over daily archives."""
