"""Models and the Spark stages for training and inference."""
