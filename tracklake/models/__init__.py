"""Training, scoring and persistence for the recommender, genre classifier and clusterer."""
