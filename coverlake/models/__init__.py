"""Statistical models trained on Silver periods."""
