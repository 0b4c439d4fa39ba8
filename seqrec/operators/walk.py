"""The per-query continuation walk, run inside Python workers.

This module imports nothing from the package, so Spark can ship it to the
workers by value. It receives, per query, the seeds and each distinct seed's
ranked neighbour list (the query's own seeds already removed).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd


def pool_order(pid: int, pool_size: int, salt: int) -> list[int]:
    """The query's permutation of ``0..pool_size-1``.

    Ordered by the lower-case hex md5 of ``'<salt>:<pid>:<idx>'``, then idx;
    the same key the Spark-side pool uses.
    """

    def key(i: int) -> tuple[str, int]:
        return hashlib.md5(f"{salt}:{pid}:{i}".encode()).hexdigest(), i

    return sorted(range(pool_size), key=key)


def continue_query(
    seeds: list[int],
    lists: dict[int, list[int]],
    make_pool: Callable[[], list[int]],
    k: int,
    window: int,
    batch: int,
) -> list[tuple[int, str, int]]:
    """Walk one query; ``(idx, origin, round)`` per pick, in rank order.

    Each distinct seed keeps a cursor into its list, so a seed visited again
    (in a later round, or as a repeated seed) resumes where it stopped.
    ``make_pool`` gives the fill order; it is only called when a fill is needed.
    """
    seen = set(seeds)
    cursor = dict.fromkeys(lists, 0)
    picks: list[tuple[int, str, int]] = []
    pool: list[int] | None = None
    pool_at = 0
    visit = list(reversed(seeds[-window:])) if seeds and window > 0 else []
    covers_all = len(seeds) <= window
    rnd = 1
    while len(picks) < k:
        added = 0
        for s in visit:
            ranked = lists.get(s)
            if not ranked:
                continue
            at, taken = cursor[s], 0
            while taken < batch and len(picks) < k and at < len(ranked):
                item = ranked[at]
                at += 1
                if item not in seen:
                    seen.add(item)
                    picks.append((item, "cooc", rnd))
                    taken += 1
            cursor[s] = at
            added += taken
            if len(picks) >= k:
                break
        if added == 0 and len(picks) < k:
            if pool is None:
                pool = make_pool()
            while added < batch and len(picks) < k and pool_at < len(pool):
                item = pool[pool_at]
                pool_at += 1
                if item not in seen:
                    seen.add(item)
                    picks.append((item, "fill", rnd))
                    added += 1
            if added == 0 and covers_all:
                break
        if added <= window:
            visit, covers_all = list(seeds), True
        else:
            visit, covers_all = list(seeds[:window]), len(seeds) <= window
        # A seed whose list is used up would add nothing; skipping its turn
        # changes no state.
        visit = [s for s in visit if cursor.get(s, 0) < len(lists.get(s, ()))]
        rnd += 1
    return picks


def walk_batches(k: int, window: int, batch: int, pool_size: int, salt: int):
    """A ``mapInPandas`` function over rows clustered and sorted by ``pid``.

    Each query arrives as one row carrying its ``seeds`` (``seed`` NULL),
    followed by one row per distinct seed with that seed's ranked list
    (``dsts``). Rows of one query are consecutive but may span Arrow batches,
    so the query being read is carried over to the next batch. Memory holds
    one batch and one query.
    """

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current: list = [None, [], {}]  # pid, seeds, lists of the query being read

        def finish(out: dict[str, list]) -> None:
            pid, seeds, lists = current
            if pid is None:
                return
            query = int(pid)
            picks = continue_query(seeds, lists, lambda: pool_order(query, pool_size, salt), k, window, batch)
            for rank, (idx, origin, rnd) in enumerate(picks, start=1):
                out["pid"].append(query)
                out["rank"].append(rank)
                out["idx"].append(idx)
                out["origin"].append(origin)
                out["round"].append(rnd)

        def frame_of(out: dict[str, list]) -> pd.DataFrame:
            return pd.DataFrame(
                {
                    "pid": pd.Series(out["pid"], dtype="int64"),
                    "rank": pd.Series(out["rank"], dtype="int32"),
                    "idx": pd.Series(out["idx"], dtype="int32"),
                    "origin": pd.Series(out["origin"], dtype="object"),
                    "round": pd.Series(out["round"], dtype="int32"),
                }
            )

        for frame in frames:
            out: dict[str, list] = {"pid": [], "rank": [], "idx": [], "origin": [], "round": []}
            for pid, seeds, seed, dsts in zip(frame["pid"], frame["seeds"], frame["seed"], frame["dsts"]):
                if pid != current[0]:
                    finish(out)
                    current[:] = [pid, [], {}]
                if seeds is not None:
                    current[1] = [int(x) for x in seeds]
                if dsts is not None and not pd.isna(seed):
                    current[2][int(seed)] = [int(x) for x in dsts]
            yield frame_of(out)
        out = {"pid": [], "rank": [], "idx": [], "origin": [], "round": []}
        finish(out)
        yield frame_of(out)

    return walk
