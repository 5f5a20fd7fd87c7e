"""Text feature extraction, training and inference for report classifiers."""
