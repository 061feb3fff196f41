"""Spark ML jobs that learn from the clean readings: gap filling, forecasting,
anomaly scores and station clusters. Every job reports its held-out quality."""
