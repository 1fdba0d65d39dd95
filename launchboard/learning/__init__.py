"""Imputation and forecasting models for the catalog. Training and inference run on the cluster."""
