"""Models trained on purchases and reviews."""
