"""Models trained on the stored delays."""
