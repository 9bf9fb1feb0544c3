"""Forecasting, segmentation, recommendation and scoring models fitted on the sales history."""
