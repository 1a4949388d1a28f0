"""Boosted trees, additive forecasters, feature selection and hyperparameter search."""
