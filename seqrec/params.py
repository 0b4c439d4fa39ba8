"""Tunable parameters of the co-occurrence and continuation jobs."""

from __future__ import annotations

from dataclasses import dataclass, field

LEVELS = ("track", "artist", "album")


@dataclass(frozen=True)
class Params:
    """Defaults follow the original challenge recommender.

    weights: score added for an item 1, 2, 3, 4 places after another
        (the frame of five items includes the item itself).
    k: picks per query.
    window: seeds visited by the first round (newest first), and the size a
        round must exceed before the next round narrows to the first seeds.
    batch: picks a seed may add in one turn; also the size of a popularity fill.
    pool_size: most popular items that serve as the fill pool.
    cold_seeds: pool items that become the seeds of a query without seeds.
    shard_rows: sequences per written shard.
    seed: salt of the per-query pool permutation.
    """

    weights: tuple[int, ...] = (4, 3, 2, 1)
    k: int = 500
    window: int = 5
    batch: int = 5
    pool_size: int = 1000
    cold_seeds: int = 5
    shard_rows: int = 1000
    seed: int = 42
    levels: tuple[str, ...] = field(default=LEVELS)

    @property
    def frame(self) -> int:
        """Largest distance between two paired items."""
        return len(self.weights)
