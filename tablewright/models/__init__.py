"""Model training, tuning and selection."""
