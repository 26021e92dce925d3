"""Text quality filtering using language references or a trained classifier."""
