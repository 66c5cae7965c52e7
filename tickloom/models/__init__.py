"""Models trained on stored ticks."""
