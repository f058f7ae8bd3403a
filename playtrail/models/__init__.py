"""Models trained on the logs: segmentation, prediction, forecasting and account scoring."""
