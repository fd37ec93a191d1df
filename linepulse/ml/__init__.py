"""Feature engineering, the status classifier and other models trained with MLlib."""
