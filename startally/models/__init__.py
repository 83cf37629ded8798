"""Prediction, recommendation, segmentation and fake review detection models trained on the reviews."""
