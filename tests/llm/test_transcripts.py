"""Recovered roles against a plain Viterbi pass over each whole conversation."""

import numpy as np
import pytest

from seqrec.llm import transcripts


def best_score(codes, emitted, model):
    best = model["start"] + emitted[codes[0]]
    for c in codes[1:]:
        best = (best[:, None] + model["follow"]).max(axis=0) + emitted[c]
    return best.max()


def score(codes, roles, emitted, model):
    steps = sum(model["follow"][a, b] for a, b in zip(roles, roles[1:]))
    return model["start"][roles[0]] + steps + sum(emitted[c][r] for c, r in zip(codes, roles))


def test_roles_lie_on_the_best_path_of_the_whole_conversation(spark, monkeypatch):
    """Conversations made up for the test; the first spans several files, and one has no id."""
    monkeypatch.setattr(transcripts, "BLOCK_SIZE", 5)
    rng = np.random.default_rng(4)
    rows = []
    for conv, turns in ((1, 300), (2, 1), (3, 17), (None, 40)):
        for t in range(turns):
            role = ("user", "assistant")[t % 2] if rng.random() < 0.4 else None
            rows.append((conv, t, role, "why? " * int(rng.integers(1, 3)) if t % 2 == 0 else "because " * int(rng.integers(1, 30))))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spoken = transcripts.in_blocks(transcripts.utterances(table))
        assert spoken.where("conv_id = 1").select("file").distinct().count() > 1
        found = {(r.conv_id, r.turn): transcripts.ROLES.index(r.role) for r in transcripts.recover_roles(table).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    model = transcripts.count_model(spoken)
    emitted = transcripts.emissions(model)
    codes = {(r.conv_id, r.turn): r.code for r in spoken.selectExpr("conv_id", "turn", f"{transcripts._CODE} code").collect()}
    assert found.keys() == codes.keys() and len(codes) == len(rows)
    for conv in (1, 2, 3, None):
        turns = sorted(t for c, t in codes if c == conv)
        said, roles = [codes[conv, t] for t in turns], [found[conv, t] for t in turns]
        assert score(said, roles, emitted, model) == pytest.approx(best_score(said, emitted, model))
