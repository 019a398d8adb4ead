"""Batch reports on videos, titles, channels, niches and pipeline health."""
