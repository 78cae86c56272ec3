"""Readers and writers for the tables the recommender jobs exchange."""
