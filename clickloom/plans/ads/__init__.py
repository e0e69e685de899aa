"""Batch jobs for the ad-click topic."""
