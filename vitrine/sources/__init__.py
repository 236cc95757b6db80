"""Readers for logs, raw daily partitions, the event topic and stored tables."""
