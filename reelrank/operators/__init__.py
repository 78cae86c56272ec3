"""DataFrame-to-DataFrame building blocks of the recommender jobs."""
