"""Structured Streaming: the refresh stream over the delivery log and continuous file landing."""
