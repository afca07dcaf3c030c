"""Model training and scoring of memory pressure."""
