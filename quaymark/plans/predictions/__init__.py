"""Models trained on the earlier years of the period to predict its final year."""
