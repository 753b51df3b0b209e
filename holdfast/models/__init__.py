"""Churn classifiers: training, hyperparameter search, prediction and explanation."""
