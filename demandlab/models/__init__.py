"""Regression models: exact least squares and tree ensembles."""
