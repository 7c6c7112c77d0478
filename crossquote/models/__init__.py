"""Machine learning models. Feature engineering, training and scoring run in Spark; only parameters are collected."""
