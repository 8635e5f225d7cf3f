"""Forecasting models that demonstrate how to use the prepared features."""
