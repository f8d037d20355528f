"""Expected-result SQL (DuckDB dialect) stating what each exactly-defined job returns.

Each statement runs over the source tables registered as views under their
own names. The tests run a job on Spark and the statement on DuckDB over the
same Parquet files and compare the rows. The statements are written
independently of the Spark plans: plain windows over whole tables, rank-sum
AUC, and so on.
"""

from __future__ import annotations

TARGET = "天河賞"

# Shapes of text cells, as RE2 full-match patterns.
DIGITS = "[0-9]+"
ODDS = r"[0-9]+(\.[0-9]+)?"
STRICT_WEIGHT = r"[0-9]+\([+-]?[0-9]+\)"
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
LENIENT_WEIGHT = r"^[^0-9]*[0-9]+\(([+\-−]?)([0-9]+)\)"


def strip(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def prize(col: str) -> str:
    x = f"replace({strip(col)}, ',', '')"
    return f"COALESCE(CASE WHEN regexp_full_match({x}, '{NUMBER}') THEN TRY_CAST({x} AS DOUBLE) END, 0.0)"


def past_finish(col: str) -> str:
    x = strip(col)
    return (
        f"COALESCE(CASE WHEN regexp_full_match({x}, '{NUMBER}') "
        f"THEN TRY_CAST(trunc(TRY_CAST({x} AS DOUBLE)) AS INTEGER) END, 0)"
    )


def odds(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{ODDS}') THEN TRY_CAST({col} AS DOUBLE) END"


def lenient_weight(col: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({col}, '([0-9]+)', 1), '') AS INTEGER)"


def lenient_delta(col: str) -> str:
    sign = f"regexp_extract({col}, '{LENIENT_WEIGHT}', 1)"
    mag = f"TRY_CAST(NULLIF(regexp_extract({col}, '{LENIENT_WEIGHT}', 2), '') AS INTEGER)"
    return f"COALESCE(CASE WHEN {sign} IN ('-', '−') THEN -{mag} ELSE {mag} END, 0)"


def seeded_hash(seed: int, key: str) -> str:
    return f"('0x' || substr(md5('{seed}:' || {key}), 1, 15))::BIGINT"


CUR = """cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY race_id, horse_number ORDER BY fetched_at DESC) AS rn
    FROM (SELECT DISTINCT * FROM race_results)) WHERE rn = 1)"""
FIN = f"""fin AS (SELECT *, TRY_CAST(finish_raw AS INTEGER) AS finish FROM cur
  WHERE regexp_full_match(finish_raw, '{DIGITS}'))"""
LAB = "lab AS (SELECT *, CASE WHEN finish <= 3 THEN 1 ELSE 0 END AS label FROM fin)"
HIST = """hist AS (SELECT h.* FROM horse_history h
  JOIN (SELECT horse_id, max(fetched_at) AS fetched_at FROM horse_history GROUP BY horse_id) m
  USING (horse_id, fetched_at))"""
AFTER = f"""anch AS (SELECT horse_id, min(row_pos) AS anchor_pos FROM hist
  WHERE regexp_matches(race_name, '{TARGET}') GROUP BY horse_id),
after AS (SELECT h.*, a.anchor_pos FROM hist h JOIN anch a USING (horse_id) WHERE h.row_pos > a.anchor_pos)"""
PRIOR = f"""prior AS (SELECT horse_id, avg({prize('prize_raw')}) AS avg_prize,
  avg({past_finish('finish_raw')}) AS avg_finish, count(*)::BIGINT AS n_rows FROM after GROUP BY horse_id)"""
CAREER = f"""career AS (SELECT horse_id, avg({prize('prize_raw')}) AS avg_prize,
  avg({past_finish('finish_raw')}) AS avg_finish, count(*)::BIGINT AS n_rows FROM hist GROUP BY horse_id)"""
CARD = """card AS (SELECT race_id, row_pos, cells[1] AS bracket, cells[2] AS horse_number_raw, cells[4] AS horse_name,
  cells[5] AS horse_id, cells[6] AS sex_age, cells[7] AS load, cells[8] AS jockey, cells[9] AS jockey_id,
  cells[11] AS weight_raw, cells[12] AS odds_raw, cells[13] AS popularity_raw
  FROM card_entries WHERE len(cells) IN (15, 17)),
runners AS (SELECT *, TRY_CAST(trim(horse_number_raw) AS INTEGER) AS horse_number FROM card)"""
PROD = "prod AS (SELECT DISTINCT race_id, horse_number, score FROM runner_scores WHERE candidate_id IS NULL)"
CAND = "cand AS (SELECT DISTINCT candidate_id, fold, race_id, horse_number, score FROM runner_scores WHERE candidate_id IS NOT NULL)"
EVAL = "ev AS (SELECT p.race_id, p.horse_number, l.label, p.score, l.race_date FROM prod p JOIN lab l USING (race_id, horse_number))"
ENRICHED = """enr AS (SELECT c.* EXCLUDE (fetched_at), p.avg_prize, p.avg_finish FROM cur c LEFT JOIN prior p USING (horse_id))"""


def training_rows(source: str = "enr") -> str:
    return f"""trn AS (SELECT race_id, TRY_CAST(finish_raw AS INTEGER) AS finish, horse_number,
  CAST(odds_raw AS DOUBLE) AS odds, popularity,
  CAST(regexp_extract(weight_raw, '^([0-9]+)\\(', 1) AS INTEGER) AS weight,
  CAST(replace(regexp_extract(weight_raw, '\\(([+-]?[0-9]+)\\)$', 1), '+', '') AS INTEGER) AS weight_delta,
  avg_prize, avg_finish
  FROM {source}
  WHERE regexp_full_match(finish_raw, '{DIGITS}') AND regexp_full_match(weight_raw, '{STRICT_WEIGHT}')
    AND regexp_full_match(odds_raw, '{ODDS}'))"""


SPLIT = f"""races AS (SELECT race_id, count(*)::BIGINT AS n_rows FROM trn GROUP BY race_id),
ordered AS (SELECT *, row_number() OVER (ORDER BY {seeded_hash(42, 'race_id')}, race_id) AS r,
  count(*) OVER () AS n FROM races),
split AS (SELECT race_id, n_rows, r <= ceil(0.2 * n) AS is_test FROM ordered),
train_races AS (SELECT race_id, n_rows FROM split WHERE NOT is_test)"""


def with_(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def ranking_metrics(rows: str, by: str | None) -> str:
    """AUC by rank sums and AP by running sums over ``rows(label, score[, by])``."""
    g = f"{by}, " if by else ""
    part = f"PARTITION BY {by} " if by else ""
    return f"""steps AS (SELECT {g}score, sum(label)::BIGINT AS pos, sum(1 - label)::BIGINT AS neg
  FROM {rows} WHERE score IS NOT NULL GROUP BY {g}score),
cum AS (SELECT *,
  COALESCE(sum(pos + neg) OVER ({part}ORDER BY score ASC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below,
  sum(pos) OVER ({part}ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
  sum(neg) OVER ({part}ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp FROM steps),
met AS (SELECT {g}COALESCE(sum(pos + neg), 0)::BIGINT AS n_rows, COALESCE(sum(pos), 0)::BIGINT AS positives,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN
    (sum(pos * (below + (pos + neg + 1) / 2.0)) - sum(pos) * (sum(pos) + 1) / 2.0) / (sum(pos) * sum(neg)) END AS auc,
  CASE WHEN sum(pos) > 0 THEN sum(pos * tp / (tp + fp)) / sum(pos) END AS ap
  FROM cum {'GROUP BY ' + by if by else ''})"""


def topk(rows: str, by: str | None, k: int = 3) -> str:
    g = f"{by}, " if by else ""
    return f"""rk AS (SELECT *, row_number() OVER (PARTITION BY {g}race_id ORDER BY score DESC NULLS LAST, horse_number) AS rnk
  FROM {rows}),
per_race AS (SELECT {g}race_id, sum(CASE WHEN rnk <= {k} THEN label ELSE 0 END) AS h, sum(label) AS t
  FROM rk GROUP BY {g}race_id),
hits AS (SELECT {g}COALESCE(sum(h), 0)::BIGINT AS hits, COALESCE(sum(t), 0)::BIGINT AS total
  FROM per_race WHERE t > 0 {'GROUP BY ' + by if by else ''})"""


UPSERT_RESULT_CORRECTIONS = with_(CUR) + "SELECT * FROM cur"
KEEP_FINISHERS = with_(CUR, FIN) + "SELECT race_id, horse_number, horse_id, finish FROM fin"
ADD_LABEL = with_(CUR, FIN, LAB) + "SELECT race_id, horse_number, finish, label FROM lab"
INVALID_TRAINING_ROWS = with_(CUR, FIN) + f"""SELECT race_id, horse_number, weight_raw, odds_raw,
  CASE WHEN NOT COALESCE(regexp_full_match(weight_raw, '{STRICT_WEIGHT}'), false) THEN 'weight' ELSE 'odds' END AS reason
FROM fin WHERE NOT COALESCE(regexp_full_match(weight_raw, '{STRICT_WEIGHT}'), false)
  OR NOT COALESCE(regexp_full_match(odds_raw, '{ODDS}'), false)"""
TYPED_RESULTS = with_(CUR) + f"""SELECT race_id, horse_number, horse_id, race_date,
  CASE WHEN regexp_full_match(finish_raw, '{DIGITS}') THEN TRY_CAST(finish_raw AS INTEGER) END AS finish,
  {odds('odds_raw')} AS odds, popularity, {lenient_weight('weight_raw')} AS weight,
  {lenient_delta('weight_raw')} AS weight_delta, {prize('prize_raw')} AS prize FROM cur"""
DISTINCT_RUNNER_HORSES = """SELECT horse_id, count(DISTINCT race_id)::BIGINT AS races, min(race_date) AS first_race,
  max(race_date) AS last_race FROM race_results WHERE horse_id IS NOT NULL GROUP BY horse_id"""
TYPED_HISTORY = f"""SELECT horse_id, fetched_at, row_pos,
  CASE WHEN regexp_full_match(date_raw, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN TRY_CAST(strptime(date_raw, '%Y/%m/%d') AS DATE) END AS race_date,
  race_name, {prize('prize_raw')} AS prize, {past_finish('finish_raw')} AS finish_num,
  COALESCE(regexp_full_match({strip('finish_raw')}, '{DIGITS}'), false) AS finished FROM horse_history"""
ROWS_AFTER_ANCHOR = with_(HIST, AFTER) + "SELECT horse_id, row_pos, anchor_pos, race_name, finish_raw, prize_raw FROM after"
PRIOR_FORM = with_(HIST, AFTER, PRIOR) + "SELECT * FROM prior"
CAREER_FORM = with_(HIST, CAREER) + "SELECT * FROM career"
CAREER_FORM_FINISHERS_ONLY = with_(HIST) + f"""SELECT horse_id, avg({prize('prize_raw')}) AS avg_prize,
  avg(CAST({strip('finish_raw')} AS INTEGER)) AS avg_finish, count(*)::BIGINT AS n_rows
FROM hist WHERE regexp_full_match({strip('finish_raw')}, '{DIGITS}') GROUP BY horse_id"""
UPSERT_HISTORY_SNAPSHOTS = with_(HIST) + "SELECT horse_id, row_pos, date_raw, race_name, finish_raw, prize_raw, fetched_at FROM hist"
HISTORY_PAGES_FOR_RUNNERS = """SELECT page_key, fetched_at, octet_length(content)::BIGINT AS content_bytes FROM horse_pages
WHERE page_key IN (SELECT horse_id FROM race_results WHERE horse_id IS NOT NULL)"""
FILTER_CARD_ROWS = with_(CARD) + "SELECT * FROM card"
FILL = """filled AS (SELECT *, COALESCE(CASE WHEN regexp_full_match(popularity_raw, '[0-9]+') THEN TRY_CAST(popularity_raw AS INTEGER) END,
  (count(*) OVER (PARTITION BY race_id) + 1)::INTEGER) AS popularity FROM runners)"""
PREPARE_CARD = with_(CARD, FILL) + f"""SELECT race_id, horse_number, horse_id, {lenient_weight('weight_raw')} AS weight,
  {lenient_delta('weight_raw')} AS weight_delta, {odds('odds_raw')} AS odds, popularity FROM filled"""
CARD_RUNNERS_WITH_FORM = with_(HIST, CAREER, CARD) + """SELECT r.race_id, r.horse_number, r.horse_id, c.avg_prize, c.avg_finish
FROM runners r LEFT JOIN career c ON r.horse_id = c.horse_id"""
CARD_RUNNERS_WITH_PRIOR_FORM = with_(HIST, AFTER, PRIOR, CARD) + """SELECT r.race_id, r.horse_number, r.horse_id, p.avg_prize, p.avg_finish
FROM runners r LEFT JOIN prior p ON r.horse_id = p.horse_id"""
CAREER_FORM_TOP3 = with_(HIST, CAREER, CARD) + """SELECT * FROM (
  SELECT r.race_id, r.horse_number, r.horse_id, c.avg_prize, c.avg_finish,
    row_number() OVER (PARTITION BY r.race_id ORDER BY c.avg_prize DESC NULLS LAST, r.horse_number) AS form_rank
  FROM runners r LEFT JOIN career c ON r.horse_id = c.horse_id) WHERE form_rank <= 3"""
ALIGN_FEATURES = with_(HIST, CAREER, CARD, FILL) + f"""SELECT f.race_id, f.horse_number, {odds('f.odds_raw')} AS odds,
  f.popularity, {lenient_weight('f.weight_raw')} AS weight, {lenient_delta('f.weight_raw')} AS weight_delta,
  c.avg_prize, c.avg_finish,
  """ + ",\n  ".join(
    f"CASE WHEN f.horse_number = {v} THEN 1 ELSE 0 END AS horse_number_{v}" for v in range(1, 19)
) + "\nFROM filled f LEFT JOIN career c ON f.horse_id = c.horse_id"
RANK_IN_RACE = with_(PROD) + """SELECT race_id, horse_number, score,
  row_number() OVER (PARTITION BY race_id ORDER BY score DESC NULLS LAST, horse_number) AS pred_rank FROM prod"""
TOP_K_PER_RACE = f"SELECT * FROM ({RANK_IN_RACE}) WHERE pred_rank <= 3"
SCORED_CARD = """scored AS (SELECT r.*, p.score,
  row_number() OVER (PARTITION BY r.race_id ORDER BY p.score DESC NULLS LAST, r.horse_number) AS pred_rank
  FROM runners r LEFT JOIN prod p USING (race_id, horse_number))"""
PICK_TOP_K = with_(CARD, PROD, SCORED_CARD) + "SELECT race_id, horse_number, score, pred_rank, pred_rank <= 7 AS pick FROM scored"
PICK_THRESHOLD = with_(CARD, PROD, SCORED_CARD) + """SELECT race_id, horse_number, score, pred_rank,
  COALESCE(score >= 0.5, false) AS pick FROM scored"""
CARD_REPORT_FROM_SCORES = with_(CARD, PROD, SCORED_CARD) + """SELECT race_id, pred_rank, score, horse_number, horse_name,
  pred_rank <= 7 AS pick, odds_raw,
  COALESCE(CASE WHEN regexp_full_match(popularity_raw, '[0-9]+') THEN TRY_CAST(popularity_raw AS INTEGER) END,
    (count(*) OVER (PARTITION BY race_id) + 1)::INTEGER) AS popularity FROM scored"""
EVALUATION_TABLE = with_(CUR, FIN, LAB, PROD, EVAL) + "SELECT race_id, horse_number, label, score FROM ev"
ROC_AUC = with_(CUR, FIN, LAB, PROD, EVAL, ranking_metrics("ev", None)) + "SELECT n_rows, positives, auc FROM met"
AVERAGE_PRECISION = with_(CUR, FIN, LAB, PROD, EVAL, ranking_metrics("ev", None)) + "SELECT n_rows, positives, ap FROM met"
TOPK_HITS = with_(CUR, FIN, LAB, PROD, EVAL, topk("ev", None)) + """SELECT 3 AS k, hits, total,
  CASE WHEN total > 0 THEN hits / total END AS recall FROM hits"""
CANDIDATE_ROWS = "crow AS (SELECT c.candidate_id, c.fold, c.race_id, c.horse_number, c.score, l.label FROM cand c JOIN lab l USING (race_id, horse_number))"
FOLD_ROWS = """frow AS (SELECT candidate_id || ':' || COALESCE(CAST(fold AS VARCHAR), '-') AS cf,
  candidate_id, fold, label, score FROM crow)"""
FOLD_METRICS = with_(CUR, FIN, LAB, CAND, CANDIDATE_ROWS, FOLD_ROWS, ranking_metrics("frow", "cf")) + """SELECT f.candidate_id, f.fold,
  m.n_rows, m.positives, m.ap, m.auc FROM met m JOIN (SELECT DISTINCT cf, candidate_id, fold FROM frow) f USING (cf)"""
CV_SUMMARY = f"""SELECT candidate_id, count(*)::BIGINT AS n_folds, avg(ap) AS cv_ap, avg(auc) AS cv_auc
FROM ({FOLD_METRICS}) GROUP BY candidate_id"""
BEST_CANDIDATE = f"""WITH s AS ({CV_SUMMARY}), ok AS (SELECT * FROM s WHERE cv_ap IS NOT NULL),
m AS (SELECT max(cv_ap) AS m FROM ok),
best AS (SELECT ok.* FROM ok, m WHERE ok.cv_ap >= m.m - (1e-8 + 1e-5 * abs(m.m))
  ORDER BY cv_auc DESC NULLS LAST, candidate_id LIMIT 1)
SELECT b.candidate_id, b.cv_ap, b.cv_auc, c.num_leaves, c.max_depth, c.min_child_samples, c.learning_rate, c.n_estimators
FROM best b JOIN model_candidates c USING (candidate_id)"""
CANDIDATE_TOPK_HITS = with_(CUR, FIN, LAB, CAND, CANDIDATE_ROWS, topk("crow", "candidate_id")) + """SELECT candidate_id, hits, total,
  CASE WHEN total > 0 THEN hits / total END AS recall FROM hits"""


def _by_year(rows_cte: list[str]) -> str:
    return with_(*rows_cte, ranking_metrics("yr", "year"), topk("yr", "year")) + """SELECT c.year, c.n_rows, c.positives, m.auc, m.ap,
  COALESCE(h.hits, 0)::BIGINT AS hits, COALESCE(h.total, 0)::BIGINT AS total
FROM (SELECT year, count(*)::BIGINT AS n_rows, sum(label)::BIGINT AS positives FROM yr GROUP BY year) c
LEFT JOIN met m USING (year) LEFT JOIN hits h USING (year)"""


MARKET_BASELINE_METRICS = _by_year([CUR, FIN, LAB, f"""yr AS (SELECT race_id, horse_number, label,
  1.0 / {odds('odds_raw')} AS score, CAST(year(race_date) AS INTEGER) AS year FROM lab
  WHERE {odds('odds_raw')} > 0)"""])
PRODUCTION_METRICS_BY_YEAR = _by_year([CUR, FIN, LAB, PROD, EVAL, """yr AS (SELECT race_id, horse_number, label, score,
  CAST(year(race_date) AS INTEGER) AS year FROM ev)"""])
ENRICH_RESULTS_WITH_FORM = with_(CUR, HIST, AFTER, PRIOR, ENRICHED) + "SELECT * FROM enr"
BUILD_TRAINING_TABLE = with_(CUR, HIST, AFTER, PRIOR, ENRICHED, training_rows()) + "SELECT * FROM trn"
TARGET_RACE_TRAINING_TABLE = with_(CUR, HIST, AFTER, PRIOR, ENRICHED, f"""tgt AS (SELECT * FROM enr
  WHERE regexp_matches(race_name, '{TARGET}'))""", training_rows("tgt")) + "SELECT * FROM trn"
SELECT_FEATURES = with_(CUR, HIST, AFTER, PRIOR, ENRICHED, training_rows()) + """SELECT race_id, horse_number, odds, popularity,
  weight, weight_delta, avg_prize, avg_finish FROM trn"""
HORSE_NUMBER_VOCABULARY = with_(CUR, HIST, AFTER, PRIOR, ENRICHED, training_rows()) + """SELECT horse_number,
  CAST(row_number() OVER (ORDER BY horse_number) AS INTEGER) AS position, 'horse_number_' || horse_number AS column_name
FROM (SELECT DISTINCT horse_number FROM trn WHERE horse_number IS NOT NULL)"""
GROUP_SPLIT = with_(CUR, HIST, AFTER, PRIOR, ENRICHED, training_rows(), SPLIT) + "SELECT * FROM split"
GROUP_KFOLD = with_(CUR, HIST, AFTER, PRIOR, ENRICHED, training_rows(), SPLIT) + """SELECT race_id, n_rows,
  CAST((row_number() OVER (ORDER BY n_rows DESC, race_id) - 1) % 5 AS INTEGER) AS fold FROM train_races"""
VALIDATION_HOLDOUT = with_(CUR, HIST, AFTER, PRIOR, ENRICHED, training_rows(), SPLIT) + f"""SELECT race_id,
  row_number() OVER (ORDER BY {seeded_hash(12, 'race_id')}, race_id) <= greatest(1, floor(0.1 * count(*) OVER ())) AS is_validation
FROM train_races"""
CLASS_WEIGHT = with_(CUR, HIST, AFTER, PRIOR, ENRICHED, training_rows(), SPLIT) + """SELECT
  COALESCE(sum(CASE WHEN finish <= 3 THEN 1 ELSE 0 END), 0)::BIGINT AS positives,
  COALESCE(sum(CASE WHEN finish <= 3 THEN 0 ELSE 1 END), 0)::BIGINT AS negatives,
  CASE WHEN sum(CASE WHEN finish <= 3 THEN 1 ELSE 0 END) > 0
    THEN sum(CASE WHEN finish <= 3 THEN 0 ELSE 1 END) / sum(CASE WHEN finish <= 3 THEN 1 ELSE 0 END) ELSE 1.0 END AS weight
FROM trn WHERE race_id IN (SELECT race_id FROM train_races)"""


def _latest(kind: str, table: str, key: str, ts: str, size: str) -> str:
    return f"""SELECT '{kind}' AS kind, page_key, fetched_at, n_fetches, content_bytes FROM (
  SELECT {key} AS page_key, {ts} AS fetched_at, {size}::BIGINT AS content_bytes,
    count(*) OVER (PARTITION BY {key})::BIGINT AS n_fetches,
    row_number() OVER (PARTITION BY {key} ORDER BY {ts} DESC, {size} DESC) AS rn FROM {table}) WHERE rn = 1"""


LATEST_PAGE_PER_KEY = "\nUNION ALL\n".join(
    [
        _latest("result", "race_pages", "page_key", "fetched_at", "octet_length(content)"),
        _latest("history", "horse_pages", "page_key", "fetched_at", "octet_length(content)"),
        _latest("card", "card_pages", "race_id", "captured_at", "strlen(html)"),
    ]
)
JOCKEY_FORM = with_(CUR, FIN, LAB) + """SELECT jockey_id, CAST(year(race_date) AS INTEGER) AS year, count(*)::BIGINT AS rides,
  sum(CASE WHEN finish = 1 THEN 1 ELSE 0 END)::BIGINT AS wins, sum(label)::BIGINT AS top3,
  sum(label) / count(*) AS top3_rate
FROM lab WHERE jockey_id IS NOT NULL GROUP BY jockey_id, year(race_date)"""
ODDS_CALIBRATION = with_(CUR, FIN, LAB, f"""o AS (SELECT {odds('odds_raw')} AS odds, label FROM lab),
b AS (SELECT *, CASE WHEN odds >= 50 THEN 50.0 WHEN odds >= 20 THEN 20.0 WHEN odds >= 10 THEN 10.0
  WHEN odds >= 5 THEN 5.0 WHEN odds >= 3 THEN 3.0 WHEN odds >= 2 THEN 2.0 WHEN odds >= 1 THEN 1.0 END AS band_low
  FROM o WHERE odds > 0)""") + """SELECT band_low,
  CASE band_low WHEN 1.0 THEN 2.0 WHEN 2.0 THEN 3.0 WHEN 3.0 THEN 5.0 WHEN 5.0 THEN 10.0 WHEN 10.0 THEN 20.0
    WHEN 20.0 THEN 50.0 END AS band_high,
  count(*)::BIGINT AS runners, sum(label)::BIGINT AS top3, sum(label) / count(*) AS top3_rate,
  avg(1.0 / odds) AS mean_implied
FROM b GROUP BY band_low"""
STREAM_UPSERT_RESULTS = with_(CUR) + """SELECT race_id, horse_number, finish_raw, odds_raw, popularity, weight_raw,
  horse_id, race_date, fetched_at FROM cur"""

FORM_AS_OF_RACE = with_(CUR) + f"""SELECT c.race_id, c.horse_number, c.horse_id, c.race_date,
  avg(h.prize) AS avg_prize, avg(h.finish) AS avg_finish, count(h.prize) AS n_rows
FROM cur c LEFT JOIN (
  SELECT horse_id, TRY_CAST(try_strptime(date_raw, '%Y/%m/%d') AS DATE) AS day,
    {prize("prize_raw")} AS prize, {past_finish("finish_raw")} AS finish
  FROM horse_history QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY horse_id)
) h ON h.horse_id = c.horse_id AND h.day < c.race_date
GROUP BY ALL"""
PICK_STRATEGY_BACKTEST = with_(CUR) + f"""SELECT year, strategy, count(DISTINCT race_id) AS races,
  count(*) FILTER (pick) AS picks, count(*) FILTER (pick AND finish <= 3) AS hits,
  count(*) FILTER (pick AND finish <= 3) / nullif(count(*) FILTER (pick), 0) AS precision,
  count(*) FILTER (pick AND finish <= 3) / nullif(count(*) FILTER (finish <= 3), 0) AS recall,
  coalesce(sum(odds) FILTER (pick AND finish = 1), 0) / nullif(count(*) FILTER (pick), 0) AS win_return
FROM (
  SELECT race_id, year(race_date)::INTEGER AS year, score, coalesce({odds("odds_raw")}, 0) AS odds,
    CASE WHEN regexp_full_match(finish_raw, '{DIGITS}') THEN TRY_CAST(finish_raw AS INTEGER) END AS finish,
    row_number() OVER (PARTITION BY race_id ORDER BY score DESC NULLS LAST, horse_number) AS place
  FROM cur JOIN (SELECT DISTINCT race_id, horse_number, score FROM runner_scores WHERE candidate_id IS NULL)
    USING (race_id, horse_number)
  WHERE finish_raw IS NULL OR finish_raw NOT IN ('取', '除')
), LATERAL (SELECT 'top_k' AS strategy, place <= 7 AS pick UNION ALL SELECT 'threshold', coalesce(score >= 0.5, false))
GROUP BY year, strategy"""

ORACLES = {
    "pick_strategy_backtest": PICK_STRATEGY_BACKTEST,
    "upsert_result_corrections": UPSERT_RESULT_CORRECTIONS,
    "keep_finishers": KEEP_FINISHERS,
    "add_label": ADD_LABEL,
    "invalid_training_rows": INVALID_TRAINING_ROWS,
    "typed_results": TYPED_RESULTS,
    "distinct_runner_horses": DISTINCT_RUNNER_HORSES,
    "filter_card_rows": FILTER_CARD_ROWS,
    "prepare_card": PREPARE_CARD,
    "card_runners_with_form": CARD_RUNNERS_WITH_FORM,
    "card_runners_with_prior_form": CARD_RUNNERS_WITH_PRIOR_FORM,
    "career_form_top3": CAREER_FORM_TOP3,
    "align_features": ALIGN_FEATURES,
    "rank_in_race": RANK_IN_RACE,
    "top_k_per_race": TOP_K_PER_RACE,
    "pick_top_k": PICK_TOP_K,
    "pick_threshold": PICK_THRESHOLD,
    "card_report_from_scores": CARD_REPORT_FROM_SCORES,
    "evaluation_table": EVALUATION_TABLE,
    "roc_auc": ROC_AUC,
    "average_precision": AVERAGE_PRECISION,
    "topk_hits": TOPK_HITS,
    "fold_metrics": FOLD_METRICS,
    "cv_summary": CV_SUMMARY,
    "best_candidate": BEST_CANDIDATE,
    "candidate_topk_hits": CANDIDATE_TOPK_HITS,
    "market_baseline_metrics": MARKET_BASELINE_METRICS,
    "production_metrics_by_year": PRODUCTION_METRICS_BY_YEAR,
    "enrich_results_with_form": ENRICH_RESULTS_WITH_FORM,
    "build_training_table": BUILD_TRAINING_TABLE,
    "target_race_training_table": TARGET_RACE_TRAINING_TABLE,
    "select_features": SELECT_FEATURES,
    "horse_number_vocabulary": HORSE_NUMBER_VOCABULARY,
    "group_split": GROUP_SPLIT,
    "group_kfold": GROUP_KFOLD,
    "validation_holdout": VALIDATION_HOLDOUT,
    "class_weight": CLASS_WEIGHT,
    "latest_page_per_key": LATEST_PAGE_PER_KEY,
    "jockey_form": JOCKEY_FORM,
    "odds_calibration": ODDS_CALIBRATION,
    "stream_upsert_results": STREAM_UPSERT_RESULTS,
    "stream_career_form": CAREER_FORM,
    "stream_card_picks": PICK_TOP_K,
}
