"""Column expressions shared by the recommender jobs."""
