"""Pairs movies with their ratings one to one on Spark and publishes those that meet the score threshold."""
