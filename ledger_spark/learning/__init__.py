"""Models trained on the statements, with their evaluation metrics."""
