"""Churn modelling: scaling, splitting, oversampling, training, evaluation and feature attribution."""
