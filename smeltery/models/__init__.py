"""Models trained on warehouse data. Training is seeded, and scoring runs in Spark."""
