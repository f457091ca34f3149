"""Statistical models trained on validated orders to provide baselines for future deliveries."""
