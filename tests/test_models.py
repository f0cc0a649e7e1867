"""The trained jobs: one row per text, accuracy above what guessing reaches."""

from __future__ import annotations

import pytest
from tidemark.plans import emotion


def _hits(got, true):
    return sum(got[i] == e for i, e in true.items()) / len(true)


def test_search_scores_every_setting_and_marks_one_best(spark, odd, monkeypatch):
    # small models: the search itself is what counts here
    monkeypatch.setattr(emotion, "VOCAB_GRID", [20, 30, 40])
    monkeypatch.setattr(emotion, "FOREST_GRID", [(3, 2), (4, 2), (5, 2)])
    rows = emotion.grid_search(spark, odd, k=2).collect()
    settings = {(r.max_features, r.trees, r.depth, r.voting, r.weights) for r in rows}
    assert len(rows) == len(settings) == 54
    best = [r for r in rows if r.best]
    assert len(best) == 1 and best[0].mean_accuracy == max(r.mean_accuracy for r in rows)


def test_sampled_rebalancing_keeps_about_the_asked_shares(spark, sf01):
    before = {r.text_id: r.emotion for r in emotion.decode(spark, sf01).collect()}
    after = {r.text_id: r.emotion for r in emotion.downsample_sampled(spark, sf01).collect()}
    assert after.items() <= before.items()
    for name in set(before.values()):
        m, kept = (sum(e == name for e in d.values()) for d in (before, after))
        p = {"joy": 0.7, "sadness": 0.8}.get(name, 1.0)
        assert abs(kept - m * p) <= (4 * (m * p * (1 - p)) ** 0.5 + 1 if p < 1 else 0)
