"""Models for scoring, classification, segmentation, recommendation and forecasting."""
