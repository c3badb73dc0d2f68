"""Machine learning models that support the close. Predictions are advisory and never used for certification."""
