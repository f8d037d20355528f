"""Stored pages -> typed rows.

Pages are stored as ``(page_key, fetched_at, content binary)`` (result and
history pages) or ``(race_id, captured_at, html string)`` (rendered race
cards). Parsing HTML has no Spark built-in that tolerates real pages, so it
runs in Python functions of one page at a time. Everything
around it stays in Spark: one fetch per key is chosen, and already-held keys
are removed, *before* any page is parsed; typing, joins and dedup happen after.
Each extractor emits either rows or one rejection row with a ``reason``, so
unreadable pages are quarantined instead of stopping the job.
"""

from __future__ import annotations

import re
from datetime import date
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furlong.sources import markup
from furlong.session import ship_package

RESULT_TABLE_SUMMARY = "レース結果"
HISTORY_TABLE_CLASS = "db_h_race_results"
KANJI_DATE = re.compile(r"([0-9]+)年([0-9]+)月([0-9]+)日")
# Result-table headers (white space removed) and the columns they fill.
RESULT_HEADERS = {
    "着順": "finish_raw",
    "馬番": "horse_number",
    "馬名": "horse_name",
    "人気": "popularity",
    "単勝": "odds_raw",
    "馬体重": "weight_raw",
    "賞金(万円)": "prize_raw",
}
# History-table headers (white space removed) and the columns they fill.
HISTORY_HEADERS = {"日付": "date_raw", "レース名": "race_name", "着順": "finish_raw", "賞金": "prize_raw"}
# Card line width after cutting, and the widths that hold a runner.
CARD_WIDTH = 15
CARD_LINE_WIDTHS = (15, 17)
CARD_LINK_CLASSES = ("HorseInfo", "Jockey")

EUC_JP = "EUC-JP"
UTF_8 = "UTF-8"


def charset_label(declared: str | None) -> str:
    """Normalise a declared charset to the two the pages use."""
    if declared and declared.strip().lower().replace("_", "-") in ("euc-jp", "eucjp", "x-euc-jp"):
        return EUC_JP
    return UTF_8


def decode(content: bytes, charset: str) -> str:
    codec = "euc_jp" if charset == EUC_JP else "utf-8"
    return content.decode(codec, errors="replace")


def result_page_charset(content: bytes) -> str:
    return charset_label(markup.declared_charset(content))


# ---------------------------------------------------------------- result pages

RESULT_ROW_SCHEMA = T.StructType(
    [
        T.StructField("page_key", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
        T.StructField("row_pos", T.IntegerType()),
        T.StructField("race_date", T.DateType()),
        T.StructField("horse_number", T.IntegerType()),
        T.StructField("horse_name", T.StringType()),
        T.StructField("horse_id", T.StringType()),
        T.StructField("jockey_id", T.StringType()),
        T.StructField("finish_raw", T.StringType()),
        T.StructField("odds_raw", T.StringType()),
        T.StructField("popularity", T.IntegerType()),
        T.StructField("weight_raw", T.StringType()),
        T.StructField("prize_raw", T.StringType()),
    ]
)


def _int_or_none(text: str | None) -> int | None:
    if text is None:
        return None
    text = text.strip()
    if not text.isascii() or not text.isdigit():
        return None
    value = int(text)
    return value if value < 2**31 else None


def _first_valid_date(text: str) -> date | None:
    for y, m, d in KANJI_DATE.findall(text):
        try:
            return date(int(y), int(m), int(d))
        except ValueError:
            continue
    return None


def _link_id(row: markup.Element, prefix: str) -> str | None:
    for a in row.iter("a"):
        href = a.attrs.get("href") or ""
        if urlparse(href).path.startswith(prefix):
            return markup.first_digit_run(href)
    return None


def _header_index(row: markup.Element | None) -> dict[str, int]:
    if row is None:
        return {}
    names = [markup.squash(th.text()) for th in row.find_all("th")]
    index: dict[str, int] = {}
    for i, name in enumerate(names):
        index.setdefault(name, i)
    return index


def extract_result_page(html: str) -> tuple[str | None, list[dict]]:
    """(reason, rows) of one result page; reason is None when the page is readable."""
    doc = markup.parse_html(html)
    table = doc.find("table", lambda e: e.attrs.get("summary") == RESULT_TABLE_SUMMARY)
    if table is None:
        return "no_table", []
    trs = table.find_all("tr")
    data_rows = [tr for tr in trs if tr.find("td") is not None]
    if not data_rows:
        return "no_rows", []
    intro = doc.find("div", lambda e: e.has_class("data_intro"))
    paragraphs = intro.find_all("p") if intro is not None else []
    if len(paragraphs) < 2:
        return "no_intro", []
    race_date = _first_valid_date(paragraphs[1].text())
    if race_date is None:
        return "no_date", []
    header = _header_index(next((tr for tr in trs if tr.find("th") is not None), None))
    rows = []
    for pos, tr in enumerate(data_rows):
        cells = [td.text().strip() for td in tr.find_all("td")]
        values = {}
        for name, col in RESULT_HEADERS.items():
            i = header.get(name)
            values[col] = cells[i] if i is not None and i < len(cells) else None
        rows.append(
            {
                "row_pos": pos,
                "race_date": race_date,
                "horse_number": _int_or_none(values["horse_number"]),
                "horse_name": values["horse_name"],
                "horse_id": _link_id(tr, "/horse"),
                "jockey_id": _link_id(tr, "/jockey"),
                "finish_raw": values["finish_raw"],
                "odds_raw": values["odds_raw"],
                "popularity": _int_or_none(values["popularity"]),
                "weight_raw": values["weight_raw"],
                "prize_raw": values["prize_raw"],
            }
        )
    return None, rows


# --------------------------------------------------------------- history pages

HISTORY_ROW_SCHEMA = T.StructType(
    [
        T.StructField("page_key", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
        T.StructField("row_pos", T.IntegerType()),
        T.StructField("date_raw", T.StringType()),
        T.StructField("race_name", T.StringType()),
        T.StructField("finish_raw", T.StringType()),
        T.StructField("prize_raw", T.StringType()),
    ]
)


def extract_history_page(html: str) -> tuple[str | None, list[dict]]:
    """(reason, rows) of one history page: rows newest first with ``row_pos`` from 0."""
    doc = markup.parse_html(html)
    table = doc.find("table", lambda e: e.has_class(HISTORY_TABLE_CLASS))
    if table is None:
        return "no_table", []
    trs = table.find_all("tr")
    if not trs:
        return "no_rows", []
    header = _header_index(trs[0])
    rows = []
    for tr in trs[1:]:
        tds = tr.find_all("td")
        if not tds:
            continue
        cells = [td.text().strip() for td in tds]
        row = {"row_pos": len(rows)}
        for name, col in HISTORY_HEADERS.items():
            i = header.get(name)
            row[col] = cells[i] if i is not None and i < len(cells) else None
        rows.append(row)
    if not rows:
        return "no_rows", []
    return None, rows


# ------------------------------------------------------------------ card pages

CARD_ROW_SCHEMA = T.StructType(
    [
        T.StructField("race_id", T.StringType()),
        T.StructField("captured_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
        T.StructField("row_pos", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)


def card_lines(html: str) -> list[list[str | None]]:
    """Values of every ``tr.HorseList`` line: each cell's text, and right after a
    cell whose class is exactly HorseInfo or Jockey, the id in its link."""
    doc = markup.parse_html(html)
    lines = []
    for tr in doc.find_all("tr", lambda e: e.has_class("HorseList")):
        values: list[str | None] = []
        for td in tr.find_all("td"):
            values.append(td.text().strip())
            if (td.attrs.get("class") or "") in CARD_LINK_CLASSES:
                link = td.find("a")
                values.append(markup.first_digit_run(link.attrs.get("href")) if link is not None else None)
        lines.append(values)
    return lines


def extract_card_page(html: str) -> tuple[str | None, list[dict]]:
    """(reason, rows): lines of 15 or 17 values, the 17-wide ones cut to 15."""
    rows = [
        {"row_pos": pos, "cells": line[:CARD_WIDTH]}
        for pos, line in enumerate(card_lines(html))
        if len(line) in CARD_LINE_WIDTHS
    ]
    return (None, rows) if rows else ("no_rows", [])


# ---------------------------------------------------------- Spark entry points

SLICE_PAGES = 64


def in_slices(batches):
    """A few pages at a time, so that a task never holds the texts and rows of a whole batch."""
    for batch in batches:
        for first in range(0, batch.num_rows, SLICE_PAGES):
            yield batch.slice(first, SLICE_PAGES)


def _parsed(pages: DataFrame, payload: str, schema: T.StructType, extract, decode_fn) -> DataFrame:
    """Rows of ``schema``, whose first two columns name a fetch: what each page holds, or the reason why it can't be read."""
    ship_package(pages.sparkSession)
    key, time = schema.fieldNames()[:2]
    names = schema.fieldNames()[2:]

    def parse(content):
        try:
            reason, rows = extract(decode_fn(content))
        except Exception as exc:
            reason, rows = f"unreadable: {type(exc).__name__}", []
        if reason is not None:
            rows = [{"reason": reason}, *rows]
        return [tuple(row.get(name) for name in names) for row in rows]

    # Without Arrow, Spark hands over a hundred pages at once instead of ten thousand.
    found = F.udf(parse, T.ArrayType(T.StructType(schema.fields[2:])), useArrow=False)
    lines = F.explode(found(payload)).alias("_line")
    return pages.select(key, F.col(time).cast("timestamp_ntz").alias(time), lines).select(key, time, "_line.*")


def _decode_result(payload: bytes) -> str:
    return decode(payload, result_page_charset(payload))


def _decode_history(payload: bytes) -> str:
    return decode(payload, EUC_JP)


def _as_text(payload: str) -> str:
    return payload


def parse_result_pages(pages: DataFrame) -> DataFrame:
    """Result pages ``(page_key, fetched_at, content)`` -> runner rows and rejections
    (rows with ``reason`` set)."""
    return _parsed(pages, "content", RESULT_ROW_SCHEMA, extract_result_page, _decode_result)


def parse_history_pages(pages: DataFrame) -> DataFrame:
    """History pages ``(page_key, fetched_at, content)`` (EUC-JP) -> ordered rows and rejections."""
    return _parsed(pages, "content", HISTORY_ROW_SCHEMA, extract_history_page, _decode_history)


def parse_card_pages(pages: DataFrame) -> DataFrame:
    """Rendered card pages ``(race_id, captured_at, html)`` -> card lines and rejections."""
    return _parsed(pages, "html", CARD_ROW_SCHEMA, extract_card_page, _as_text)


def _decode_rows(batches):
    arrow_schema = pa.schema([(f.name, pa.timestamp("us") if f.name == "fetched_at" else pa.string()) for f in DECODED_SCHEMA.fields])
    for batch in in_slices(batches):
        cols = batch.to_pydict()
        charsets, texts = [], []
        for kind, payload in zip(cols["kind"], cols["content"]):
            cs = EUC_JP if kind == "history" else result_page_charset(payload)
            charsets.append(cs)
            texts.append(decode(payload, cs))
        yield pa.RecordBatch.from_pydict(
            {
                "kind": cols["kind"],
                "page_key": cols["page_key"],
                "fetched_at": cols["fetched_at"],
                "charset": charsets,
                "html": texts,
            },
            schema=arrow_schema,
        )


DECODED_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("page_key", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("charset", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)


def decode_pages(result_pages: DataFrame, history_pages: DataFrame) -> DataFrame:
    """Page bytes -> text: result pages by their declared charset (else UTF-8),
    history pages as EUC-JP; invalid bytes become U+FFFD."""
    ship_package(result_pages.sparkSession)
    both = result_pages.select(F.lit("result").alias("kind"), "page_key", "fetched_at", "content").unionByName(
        history_pages.select(F.lit("history").alias("kind"), "page_key", "fetched_at", "content")
    )
    both = both.withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    return both.mapInArrow(_decode_rows, DECODED_SCHEMA)


def latest_fetch(pages: DataFrame, key: str = "page_key", time_col: str = "fetched_at",
                 size: "F.Column | None" = None) -> DataFrame:
    """One fetch per key: the latest, the larger page among fetches at the same time.

    Done with an aggregate of ``max(struct(time, size, ...))`` so repeated fetches
    of one key are combined map-side before the shuffle, and the page body is
    moved once.
    """
    size = size if size is not None else F.octet_length("content")
    others = [c for c in pages.columns if c not in (key, time_col)]
    packed = F.struct(F.col(time_col).alias("_t"), size.alias("_s"), *[F.col(c) for c in others])
    latest = pages.groupBy(key).agg(F.max(packed).alias("_p"), F.count(F.lit(1)).alias("n_fetches"))
    return latest.select(key, F.col("_p._t").alias(time_col), *[F.col(f"_p.{c}").alias(c) for c in others],
                         "n_fetches", F.col("_p._s").cast("long").alias("content_bytes"))
