"""Preprocessing, training, comparison and persistence for emissions regression models."""
