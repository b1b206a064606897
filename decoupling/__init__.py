"""Correlation-breakdown detection over large panels of daily price series, on Spark."""
