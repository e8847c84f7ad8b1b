"""Gradient-boosted tree models that predict the next action and its time, using Spark MLlib."""
