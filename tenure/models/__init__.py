"""Spark ML stages for the churn models and their reports."""
