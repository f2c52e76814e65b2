"""Iterative and machine learning analyses: entity resolution, bias-adjusted ratings and text models."""
