"""Structured Streaming jobs: continuous scoring of requests and churn records."""
