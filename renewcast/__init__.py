"""Subscription-retention analytics on Spark: cohorts, features, a churn model and its reports."""

__version__ = "0.1.0"
