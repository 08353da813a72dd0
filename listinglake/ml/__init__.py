"""Random forest price model on Spark MLlib: features, training, evaluation and tracking."""
