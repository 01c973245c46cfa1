"""Model training with MLlib, and one-step-ahead or recursive scoring."""
