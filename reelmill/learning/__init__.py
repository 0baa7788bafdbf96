"""Data-parallel training, scoring and evaluation of the dense age regressor."""
