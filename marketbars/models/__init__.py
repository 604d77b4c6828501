"""Models trained on warehouse data: forecasting, clustering, classification, outlier detection."""
