"""Statistical and machine learning models. Results are deterministic for the same input rows."""
