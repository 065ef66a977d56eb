"""Data splitting, training, evaluation, persistence and inference for the demand models."""
