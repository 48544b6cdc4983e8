"""Credit-risk modelling with Spark MLlib."""
