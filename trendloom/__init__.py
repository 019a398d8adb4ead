"""Trendloom: trend analytics over a stream of video-statistics events, on Spark."""

__version__ = "0.1.0"
