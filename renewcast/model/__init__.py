"""Churn classifier: training data, fitting, scoring, validation, explainability and monitoring."""
