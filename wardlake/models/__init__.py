"""Prediction, model monitoring and retraining on cleaned admissions."""
