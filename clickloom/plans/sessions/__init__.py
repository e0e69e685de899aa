"""Sessionization, session metrics, sampling and storage."""
