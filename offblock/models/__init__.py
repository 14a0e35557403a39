"""Departure delay models: feature engineering, training, evaluation and inference."""
