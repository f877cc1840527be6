"""Models trained on the stored history with Spark to complement the fixed rules."""
