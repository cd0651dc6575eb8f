"""Column expressions shared by every operator."""

from hoopspark.functions.exprs import (
    fold,
    next_season,
    rnd,
    safe_div,
    win_int,
)

__all__ = ["fold", "next_season", "rnd", "safe_div", "win_int"]
