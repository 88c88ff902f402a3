"""Models trained on ratings: the title recommender, and models of scores, preferences and ages."""
