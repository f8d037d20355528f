"""Model jobs on the smallest tables, reusing one saved model."""

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from furlong.operators import splits
from furlong.plans import cards, modeling
from furlong.plans.training import training_table


@pytest.fixture(scope="module")
def root(spark):
    path = data_root("sf0.001")
    modeling.train_top3(spark, path, "cv_ap")
    return path


def test_search_cv_scores_every_candidate(spark, root):
    rows = modeling.search_cv(spark, root).collect()
    assert sorted(r.candidate_id for r in rows) == [c["candidate_id"] for c in modeling.candidates(spark, root)]
    assert len(rows) == 40 and all(r.n_folds == 5 for r in rows)
    assert all(r.cv_ap is None or 0.0 <= r.cv_ap <= 1.0 for r in rows)


def test_search_holdout_marks_one_winner(spark, root):
    rows = modeling.search_holdout(spark, root).collect()
    best = min((r for r in rows if r.val_auc is not None), key=lambda r: (-r.val_auc, r.candidate_id))
    assert len(rows) == 40 and [r.candidate_id for r in rows if r.is_best] == [best.candidate_id]


def test_training_rounds_end_after_the_patience(spark, root):
    rows = sorted(modeling.training_rounds(spark, root).collect())
    best = [r["round"] for r in rows if r.is_best]
    low = min(r.valid_loss for r in rows)
    assert [r["round"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) == min(1000, best[0] + 100)
    assert best == [next(r["round"] for r in rows if r.valid_loss == low)]


def test_drawn_candidates_join_the_search(spark, root):
    stored = {c["candidate_id"] for c in modeling.candidates(spark, root)}
    drawn = {r.candidate_id for r in modeling.draw_search_candidates(spark, root, n=3).collect()}
    assert drawn == {max(stored) + i for i in (1, 2, 3)}
    assert {r.candidate_id for r in modeling.search_holdout(spark, root, drawn=True).collect()} == stored | drawn


def test_model_from_pages_is_reused_until_the_table_changes(spark, root, monkeypatch):
    first = modeling.train_model_from_pages(spark, root, n=2).collect()
    assert len(first) == 1 and first[0].train_races > first[0].test_races and first[0].page_races > 0
    monkeypatch.setattr(modeling, "train", lambda *a, **k: pytest.fail("trained again on equal content"))
    assert modeling.train_model_from_pages(spark, root, n=2).collect() == first


def test_score_runners_covers_the_test_races(spark, root):
    scored = modeling.score_runners(spark, root)
    table = training_table(spark, root)
    test = splits.group_split(table).filter("is_test").select("race_id")
    want = table.join(test, "race_id", "left_semi").select(
        "race_id", "horse_number", (F.col("finish") <= 3).cast("int").alias("label")
    )
    got = scored.select("race_id", "horse_number", "label")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert scored.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_roundtrip_and_saved_evaluation(spark, root):
    rt = modeling.model_roundtrip(spark, root).collect()
    assert rt and all(r.score_saved == r.score_loaded for r in rt)
    ev = modeling.evaluate_saved_model(spark, root).first()
    assert ev.n_rows == len(rt) and ev.hits <= ev.total
    imp = modeling.feature_importance(spark, root).collect()
    assert {r.feature for r in imp} >= {"odds", "popularity", "weight", "weight_delta", "avg_prize", "avg_finish"}


def test_predict_race_cards_ranks_every_runner(spark, root):
    report = modeling.predict_race_cards(spark, root)
    runners = cards.filter_card_rows(spark, root)
    assert report.count() == runners.count()
    rows = report.collect()
    by_race = {}
    for r in rows:
        by_race.setdefault(r.race_id, []).append(r)
    for race in by_race.values():
        race.sort(key=lambda r: r.pred_rank)
        assert [r.pred_rank for r in race] == list(range(1, len(race) + 1))
        scores = [r.score for r in race]
        assert all(a >= b for a, b in zip(scores, scores[1:]))
        assert [r.pick for r in race] == [r.pred_rank <= 7 for r in race]
    with pytest.raises(ValueError):
        modeling.predict_race_cards(spark, root, strategy="random")


def test_design_matrix_encodes_the_training_table(spark):
    from furlong.plans import training

    path = data_root("odd")
    matrix = {(r.race_id, r.horse_number): r for r in training.training_design_matrix(spark, path).collect()}
    table = training.training_table(spark, path).collect()
    vocab = sorted({r.horse_number for r in table if r.horse_number is not None})
    assert len(matrix) == len(table)
    for t in table:
        m = matrix[(t.race_id, t.horse_number)]
        assert m.label == (1 if t.finish <= 3 else 0)
        assert (m.odds, m.popularity, m.weight, m.weight_delta) == (t.odds, t.popularity, t.weight, t.weight_delta)
        assert [m[f"horse_number_{v}"] for v in vocab] == [1 if v == t.horse_number else 0 for v in vocab]
