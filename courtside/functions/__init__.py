"""Column helpers shared by the operators (all built-in Spark expressions)."""

from courtside.functions.columns import (
    bound, clip_lower, is_usable_pred, nonzero,
    seed_line, venue_adjustment,
)

__all__ = ["bound", "clip_lower", "is_usable_pred", "nonzero",
           "seed_line", "venue_adjustment"]
