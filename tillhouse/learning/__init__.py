"""Lightweight models for sales forecasting, repeat purchases, segmentation and price imputation."""
