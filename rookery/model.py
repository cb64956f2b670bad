"""The data model: column names and default parameters for ranking and recommendation.

edges      (follower, followee); duplicate rows act as edge weights, and self-loops are allowed
profiles   (user_id, games, movies, music); posting frequency per topic, expected to sum to 10
ranks      (user_id, rank); sums to 1
candidates (user_id, topic, freq, src); `src` is the top poster known to an interested user
events     (event_id, follower, followee, event_type, event_time, received_at)
"""

EDGE_KEY = ["follower", "followee"]

# Profile topics, in tie-breaking order.
TOPICS = ("games", "movies", "music")
PROFILE_TOTAL = 10.0
PROFILE_TOTAL_TOLERANCE = 0.0015
INTEREST_THRESHOLD = 3.0

ITERATIONS = 10
DAMPING = 0.85
LEADERBOARD_SIZE = 100
