"""Models trained on staged data: segmentation, failure and dormancy risk, forecasting and anomaly detection."""
