"""Customer feature engineering and models for churn, spend and segmentation."""
