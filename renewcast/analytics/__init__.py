"""Retention, revenue, service-quality and data-quality reports that don't require a model."""
