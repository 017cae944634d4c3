"""Restartable multi-step pipelines triggered by a scheduler."""
