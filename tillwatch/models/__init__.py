"""Classifier training, tuning, scoring and explainability."""
