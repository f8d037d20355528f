"""Render pages from known rows, extract them with Spark, and compare; check
rejection reasons and charset handling."""

import datetime

import pyarrow as pa
from pyspark.sql import functions as F

from furlong.plans import pages as page_jobs
from furlong.sources import pages as src

T0 = datetime.datetime(2025, 3, 1, 12, 0)
HEADERS = ["着 順", "枠 番", "馬 番", "馬名", "性齢", "斤量", "騎手", "タイム", "着差", "人 気", "単勝", "馬体重", "調教師", "賞金(万円)"]


def result_page(rows, charset="UTF-8", intro=True, date_text="2024年1月5日 1回", table=True, meta=True):
    """A made-up result page in the stored layout, built for these tests."""
    head = f'<meta charset="{charset}">' if meta else ""
    trs = "".join(
        "<tr>"
        + f"<td>{r['finish']}</td><td>1</td><td>{r['number']}</td>"
        + (f'<td><a href="/horse/{r["horse"]}/">馬{r["number"]}</a></td>' if r.get("horse") else "<td>名無し</td>")
        + "<td>牡3</td><td>55.0</td>"
        + f'<td><a href="/jockey/result/recent/{r["jockey"]}/">騎手</a></td>'
        + f"<td>1:58.3</td><td></td><td>{r['pop']}</td><td>{r['odds']}</td><td>{r['weight']}</td><td>調教師</td><td>{r['prize']}</td>"
        + "</tr>"
        for r in rows
    )
    header = "<tr>" + "".join(f"<th>{h}</th>" for h in HEADERS) + "</tr>"
    tbl = f'<table summary="レース結果">{header}{trs}</table>' if table else "<p>メンテナンス中</p>"
    intro_html = (
        f'<div class="data_intro"><dl><dd><p><span>芝2000m</span></p></dd></dl><p class="smalltxt">{date_text}</p></div>'
        if intro else ""
    )
    html = f"<html><head>{head}<title>t</title></head><body>{intro_html}{tbl}<br></body></html>"
    return html.encode("euc_jp" if charset == "EUC-JP" else "utf-8")


ROWS = [
    {"finish": "1", "number": 3, "horse": "2021105001", "jockey": "01234", "pop": "2", "odds": "3.4", "weight": "480(+4)", "prize": "1,200.0"},
    {"finish": "中", "number": 1, "horse": None, "jockey": "00011", "pop": "", "odds": "---", "weight": "計不", "prize": ""},
]


def pages_df(spark, items):
    return spark.createDataFrame(items, "page_key string, fetched_at timestamp_ntz, content binary")


def test_result_page_round_trip_in_both_charsets(spark):
    for charset in ("UTF-8", "EUC-JP"):
        df = pages_df(spark, [("202401010101", T0, bytearray(result_page(ROWS, charset)))])
        out = src.parse_result_pages(df).orderBy("row_pos").collect()
        assert [r.reason for r in out] == [None, None]
        first, second = out
        assert (first.horse_number, first.horse_id, first.jockey_id, first.finish_raw) == (3, "2021105001", "01234", "1")
        assert (first.odds_raw, first.popularity, first.weight_raw, first.prize_raw) == ("3.4", 2, "480(+4)", "1,200.0")
        assert first.race_date == datetime.date(2024, 1, 5) and first.horse_name == "馬3"
        assert (second.horse_id, second.popularity, second.finish_raw) == (None, None, "中")


def test_result_page_reasons(spark):
    items = [
        ("a", T0, bytearray(result_page(ROWS, table=False))),
        ("b", T0, bytearray(result_page([]))),
        ("c", T0, bytearray(result_page(ROWS, intro=False))),
        ("d", T0, bytearray(result_page(ROWS, date_text="2024年13月5日"))),
        ("e", T0, bytearray(result_page(ROWS, meta=False))),
    ]
    out = src.parse_result_pages(pages_df(spark, items))
    reasons = {r.page_key: r.reason for r in out.filter(F.col("reason").isNotNull()).collect()}
    assert reasons == {"a": "no_table", "b": "no_rows", "c": "no_intro", "d": "no_date"}
    assert out.filter(F.col("page_key") == "e").count() == 2


def test_invalid_bytes_become_replacement_characters(spark):
    body = result_page(ROWS, "EUC-JP").replace("調教師".encode("euc_jp"), b"\xff\xfe", 1)
    df = pages_df(spark, [("k", T0, bytearray(body))]).select(
        "page_key", "fetched_at", "content"
    )
    decoded = src.decode_pages(df, df.limit(0)).first()
    assert decoded.charset == "EUC-JP" and "�" in decoded.html


def history_page(rows, header_finish="着順"):
    """A made-up horse history page (EUC-JP), newest race first."""
    head = "".join(f"<th>{h}</th>" for h in ["日付", "開催", "レース名", header_finish, "賞金"])
    body = "".join(
        f"<tr><td>{d}</td><td>1京都1</td><td><a href='/race/1/'>{n}</a></td><td>{f}</td><td> {p} </td></tr>"
        for d, n, f, p in rows
    )
    html = f'<html><head><meta charset="EUC-JP"></head><body><table class="db_h_race_results nk_tb_common"><thead><tr>{head}</tr></thead><tbody>{body}<tr><th>計</th></tr></tbody></table></body></html>'
    return bytearray(html.encode("euc_jp"))


def test_history_page_round_trip(spark):
    rows = [("2024/10/01", "天河賞(G1)", "2", "500.0"), ("2024/05/01", "オープン", "中", "-")]
    df = pages_df(spark, [("2019100001", T0, history_page(rows, "着 順")), ("2019100002", T0, bytearray(b"<html></html>"))])
    out, rejected = page_jobs.history_rows_from_pages(df)
    got = [(r.row_pos, r.race_name, r.finish_raw, r.prize_raw) for r in out.orderBy("row_pos").collect()]
    assert got == [(0, "天河賞(G1)", "2", "500.0"), (1, "オープン", "中", "-")]
    assert [(r.page_key, r.reason) for r in rejected.collect()] == [("2019100002", "no_table")]


def card_page(lines):
    """A made-up rendered race card; each line is (number, horse id, number of cells)."""
    trs = []
    for number, horse, width in lines:
        tds = [f'<td class="Waku">1</td>', f'<td class="Umaban">{number}</td>', '<td class="CheckMark"></td>',
               f'<td class="HorseInfo"><span><a href="https://example.test/horse/{horse}">名</a></span></td>',
               '<td class="Barei">牡3</td>', '<td class="Futan">55.0</td>',
               '<td class="Jockey"><a href="/jockey/result/recent/01126/">騎手</a></td>',
               '<td class="Trainer">調教師</td>', '<td class="Weight">480(−2)</td>', '<td>3.1</td>', '<td>**</td>']
        tds += ['<td class="Memo"></td>'] * (width - 11)
        trs.append('<tr class="HorseList">' + "".join(tds) + "</tr>")
    return f"<html><body><table>{''.join(trs)}</table></body></html>"


def test_card_page_lines(spark):
    html = card_page([(1, "2019000001", 13), (2, "2019000002", 15), (3, "2019000003", 11)])
    df = spark.createDataFrame([("202501010101", T0, html)], "race_id string, captured_at timestamp_ntz, html string")
    rows = page_jobs.card_rows_from_pages(df).orderBy("horse_number").collect()
    assert [(r.horse_number, r.horse_id, r.jockey_id, r.weight_raw, r.popularity_raw) for r in rows] == [
        (1, "2019000001", "01126", "480(−2)", "**"),
        (2, "2019000002", "01126", "480(−2)", "**"),
    ]


def test_pages_are_handed_to_python_in_small_numbers(spark):
    """However many pages a task has, its Python process must not hold them all."""
    row = [("A", T0, b"<p>")]
    pages = spark.createDataFrame(row, "page_key string, fetched_at timestamp, content binary")
    parsed = src.parse_result_pages(pages)
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "InArrow" not in plan and parsed.first().reason == "no_table"


def test_pages_are_parsed_a_few_at_a_time():
    pages = pa.RecordBatch.from_pydict({"n": list(range(3 * src.SLICE_PAGES + 1))})
    slices = list(src.in_slices([pages, pages.slice(0, 0)]))
    assert max(s.num_rows for s in slices) == src.SLICE_PAGES
    assert [n for s in slices for n in s.column("n").to_pylist()] == pages.column("n").to_pylist()
