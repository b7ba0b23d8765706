"""Weighting, regression, forecasting and clustering over the survey tables."""
