"""Fitted models: forecasts, efficiency factors, uncertainty and budget recommendations."""
