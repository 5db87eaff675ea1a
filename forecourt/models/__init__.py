"""Training and inference for the classifiers and segmentation models."""
