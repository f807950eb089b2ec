"""Machine learning models trained on warehouse data. Training runs on Spark and is deterministic."""
