"""Statistical and machine learning models for price, time to sell, condition and volume."""
