"""Foreclosure model: features, split, MLlib pipeline, scoring and evaluation."""
