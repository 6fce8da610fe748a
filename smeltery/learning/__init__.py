"""Models trained on the sales data. Training and scoring both run on Spark."""
