"""Statistics, graphs and factor models over ratings, ``(user_id, item_id, rating, rated_at)``."""
