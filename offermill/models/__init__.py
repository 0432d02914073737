"""Models trained on the catalog to impute and validate supplier data."""
