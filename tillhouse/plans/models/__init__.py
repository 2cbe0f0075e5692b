"""Machine learning models trained on orders and reviews."""
