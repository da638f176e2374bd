"""Statistical and machine learning models of weekly sales."""
