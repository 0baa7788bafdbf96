"""Catalogue jobs built from the operators: parsing, loading, reporting, feature preparation and model training."""
