"""Machine learning models trained on the event table."""
