"""Segmentation, scoring, recommendation and forecasting models trained on order history."""
