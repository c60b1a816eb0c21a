"""Models trained on warehouse data: segments, predictions, recommendations and outlier scores."""
