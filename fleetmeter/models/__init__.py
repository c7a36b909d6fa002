"""Models trained on usage tables: workload classification, power estimation, traffic forecasting, anomaly detection."""
