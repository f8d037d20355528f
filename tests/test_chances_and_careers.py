"""Calibrated chances, merged careers and predictions from pages, checked in plain Python."""

import pytest

from conftest import data_root
from furlong.operators.results import current_results
from furlong.plans import cards, evaluation, modeling, pages
from furlong.session import read_table


def isotonic(points):
    """Least-squares non-decreasing fit of (score, label): score -> value, by pooling neighbours out of order."""
    blocks = []
    for score in sorted({s for s, _ in points}):
        labels = [y for s, y in points if s == score]
        blocks.append([sum(labels), len(labels), [score]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, count, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + count, blocks[-1][2] + scores]
    return {s: total / count for total, count, scores in blocks for s in scores}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_chances_follow_the_isotonic_fit(spark, scale):
    root = data_root(scale)
    held = [(r.score, r.label) for r in evaluation.evaluation_table(spark, root).collect() if r.score is not None]
    fit = isotonic(held)
    known = sorted(fit)
    assert sum(fit[s] for s, _ in held) == pytest.approx(sum(y for _, y in held))
    rows = cards.calibrated_card_chances(spark, root).collect()
    assert len(rows) == cards.filter_card_rows(spark, root).count()
    for r in rows:
        if r.score is None:
            assert r.chance is None
            continue
        below, above = max((s for s in known if s <= r.score), default=known[0]), min((s for s in known if s >= r.score), default=known[-1])
        share = (r.score - below) / (above - below) if above > below else 0
        assert r.chance == pytest.approx(fit[below] + share * (fit[above] - fit[below]))


def test_predictions_from_pages_cover_every_line(spark):
    root = data_root("odd")
    rows = modeling.predict_from_pages(spark, root).collect()
    assert len(rows) == pages.ingest_card_pages(spark, root).count()
    races = {}
    for r in rows:
        races.setdefault(r.race_id, []).append(r)
    for race in races.values():
        race.sort(key=lambda r: (-r.score, r.horse_number is None, r.horse_number or 0, r.line))
        assert [r.pred_rank for r in race] == list(range(1, len(race) + 1)) and [r.pick for r in race] == [i < 7 for i in range(len(race))]
        assert sorted(r.line for r in race) == list(range(len(race)))
