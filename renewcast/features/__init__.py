"""Build labelled cohorts, order-level facts and subscription-level features from source tables."""
