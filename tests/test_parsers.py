"""Hand-computed cases for the cell parsers and small operators."""

import datetime

import pytest

from furlong.functions import parse
from furlong.operators import card as card_ops
from furlong.operators import features, ranking, results


def one_col(spark, values, name="c", typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {typ}")


def collect(df, col):
    picked = df if isinstance(col, int) else df.select(col)
    return [r[0] for r in picked.collect()]


def test_keep_finishers_digits_only(spark):
    df = one_col(spark, ["1", "12", "中", "3(降)", "", None, " 4", "１"], "finish_raw")
    kept = results.keep_finishers(df)
    assert sorted(collect(kept, "finish")) == [1, 12]


def test_link_id(spark):
    df = one_col(spark, ["/horse/2021105001/", "/jockey/result/recent/01234/", "/race/123/", None])
    out = df.select(parse.link_id("c").alias("a"), parse.link_id("c", "/horse").alias("b")).collect()
    assert [r.a for r in out] == ["2021105001", "01234", "123", None]
    assert [r.b for r in out] == ["2021105001", None, None, None]


def test_kanji_date(spark):
    df = one_col(spark, ["2024年1月5日 1回", "2024年13月5日", "no date"])
    assert collect(df.select(parse.parse_kanji_date("c")), 0) == [datetime.date(2024, 1, 5), None, None]


def test_strict_weight(spark):
    df = one_col(spark, ["480(+4)", "502(-10)", "466(0)", "480", "計不"])
    w, d = parse.split_weight_strict("c")
    out = df.select(w.alias("w"), d.alias("d"), parse.strict_weight_valid("c").alias("ok")).collect()
    assert [(r.w, r.d, r.ok) for r in out] == [
        (480, 4, True), (502, -10, True), (466, 0, True), (None, None, False), (None, None, False)
    ]


def test_lenient_weight(spark):
    df = one_col(spark, ["480(−6)", "480", "480(前計不)", "計不", "455(+5)", None])
    w, d = parse.split_weight_lenient("c")
    out = [(r.w, r.d) for r in df.select(w.alias("w"), d.alias("d")).collect()]
    assert out == [(480, -6), (480, 0), (480, 0), (None, 0), (455, 5), (None, 0)]


def test_odds(spark):
    df = one_col(spark, ["3.4", "---.-", "---", "", None, "12", "1d", "NaN"])
    assert collect(df.select(parse.parse_odds("c")), 0) == [3.4, None, None, None, None, 12.0, None, None]


def test_prize(spark):
    df = one_col(spark, ["1,200.5", "-", "", "-5", None, " 900.0 ", " - ", "junk"])
    assert collect(df.select(parse.parse_prize("c")), 0) == [1200.5, 0.0, 0.0, -5.0, 0.0, 900.0, 0.0, 0.0]


def test_past_finish(spark):
    df = one_col(spark, ["3", "中", "", None, "3(降)", " 7 ", "2.9"])
    assert collect(df.select(parse.parse_past_finish("c")), 0) == [3, 0, 0, 0, 0, 7, 2]


def test_add_label(spark):
    df = one_col(spark, [3, 4, 0], "finish", "int")
    assert collect(results.add_label(df), "label") == [1, 0, 1]


def test_card_widths(spark):
    rows = [("r1", i, [str(j) for j in range(w)]) for i, w in enumerate([14, 15, 16, 17])]
    df = spark.createDataFrame(rows, "race_id string, row_pos int, cells array<string>")
    kept = card_ops.filter_card_rows(df).orderBy("row_pos").collect()
    assert [r.row_pos for r in kept] == [1, 3]
    assert kept[1].popularity_raw == "12" and kept[1].weight_raw == "10"


def test_fill_popularity_counts_per_race(spark):
    df = spark.createDataFrame(
        [("a", "2"), ("a", "**"), ("a", ""), ("b", "**")], "race_id string, popularity_raw string"
    )
    out = sorted((r.race_id, r.popularity) for r in card_ops.fill_popularity(df).collect())
    assert out == [("a", 2), ("a", 4), ("a", 4), ("b", 2)]


def test_picks(spark):
    df = spark.createDataFrame(
        [("r", 1, 0.2), ("r", 3, 0.9), ("r", 4, 0.5), ("r", 5, None)],
        "race_id string, horse_number int, score double",
    )
    ranked = ranking.rank_in_race(df)
    top0 = ranking.add_picks(ranked, "top_k", k=0).orderBy("pred_rank").collect()
    assert [r.horse_number for r in top0] == [3, 4, 1, 5]
    assert [r.pick for r in top0] == [True, False, False, False]
    thr = ranking.add_picks(ranked, "threshold", threshold=0.5).orderBy("pred_rank").collect()
    assert [r.pick for r in thr] == [True, True, False, False]
    with pytest.raises(ValueError):
        ranking.add_picks(ranked, "random")


def test_one_hot_unseen_number_is_all_zero(spark):
    df = spark.createDataFrame([(19,), (3,)], "horse_number int")
    row = df.select(*features.one_hot(df, list(range(1, 19)))).collect()
    assert sum(row[0]) == 0 and sum(row[1]) == 1 and row[1]["horse_number_3"] == 1


def test_select_features_names_missing(spark):
    df = spark.createDataFrame([("r", 1)], "race_id string, horse_number int")
    with pytest.raises(ValueError, match="odds.*popularity"):
        features.select_features(df)


def test_latest_per_key_ignores_order_and_copies(spark):
    ts = datetime.datetime
    rows = [
        ("r", 1, "3.0", ts(2024, 1, 1)),
        ("r", 1, "3.5", ts(2024, 2, 1)),
        ("r", 1, "3.5", ts(2024, 2, 1)),
        ("r", 2, "9.9", ts(2023, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "race_id string, horse_number int, odds_raw string, fetched_at timestamp_ntz")
    out = sorted(tuple(r) for r in results.current_results(df.repartition(3)).collect())
    assert out == [("r", 1, "3.5", ts(2024, 2, 1)), ("r", 2, "9.9", ts(2023, 1, 1))]
