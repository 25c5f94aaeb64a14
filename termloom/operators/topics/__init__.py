"""Topic model training, inference and reporting."""
