"""Default values for parameters shared across jobs."""

# Minimum number of positive ratings for a title to be included in the recommender model.
MIN_RATINGS = 250

# Lower threshold that includes long-tail titles.
LONG_TAIL_MIN_RATINGS = 10

# Length of a recommendation list.
NEIGHBOURS = 5

# Title used for spot checks and single-title searches.
FOCUS_TITLE = "The Lantern of Orrowmere"

# Seed for all random sampling, so that runs are reproducible.
SEED = 42

# Number of batches to split a stored log into for replay.
REPLAY_BATCHES = 3
