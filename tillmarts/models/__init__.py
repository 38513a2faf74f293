"""Models for demand, store segmentation, risk scoring, label imputation and impact estimation."""
