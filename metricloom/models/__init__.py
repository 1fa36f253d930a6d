"""Statistical and machine learning models built on historical fleet metrics."""
