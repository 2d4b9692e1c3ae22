"""Fitting, scoring and validating delay models."""
