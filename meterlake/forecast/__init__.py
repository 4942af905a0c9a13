"""Load forecasting with Spark ML. Both training and scoring run on the cluster."""
