"""Training, selecting, saving and applying the top-three classifier.

Whole races go to test and train, folds and validation by seeded hashes. A search
grows the models of all candidates side by side and keeps a ledger of its fits, so a
restart continues where the last run stopped. Everything saved is keyed by the inputs
and settings it came from; unless forced, a job starts from the newest complete stage.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furlong.functions.parse import parse_finish
from furlong.operators import boosting, features, metrics, ranking, splits
from furlong.operators import card as card_ops
from furlong.operators import history as hist_ops
from furlong.operators.boosting import Fit, Packed
from furlong.operators.joins import attach_by_key
from furlong.operators.model import CANDIDATE_COLUMNS, FALLBACK_PARAMS, Model, draw_candidates, feature_names
from furlong.operators.model import positive_weight, split_counts
from furlong.plans.cards import REPORT_COLUMNS, write_report
from furlong.plans.evaluation import SELECTION_POLICIES, choose_best, cv_summary_of
from furlong.plans.pages import card_rows_from_pages, newest_history_rows, training_table_with_pages
from furlong.plans.training import training_table, vocabulary_values
from furlong.session import checkpoint_dir, read_table
from furlong.sources.snapshots import current_version, new_version, publish_csv, publish_parquet, read_current, read_parts
from furlong.sources.snapshots import store_path

MODEL_FORM = 2  # part of every key, so models saved in an earlier form are not reused
SOURCES = ["race_results", "horse_history", "model_candidates"]
SUMMARY_COLUMNS = "train_races bigint, test_races bigint, train_auc double, test_auc double, cv_ap double"
SCORE_KEYS = ["race_id", "horse_number", "label"]


@dataclass
class Prepared:
    """Labelled rows with ``is_test`` and, for training races, the part that fits choose by:
    twice the fold, plus one for races set aside for early stopping."""

    data: DataFrame
    packed: Packed
    weight: float
    train_races: int
    test_races: int

    @property
    def parts(self) -> list[int]:
        return sorted(self.packed.totals)

    def holdout_fit(self, params: dict, patience: int = 100) -> Fit:
        fitted, aside = [p for p in self.parts if p % 2 == 0], [p for p in self.parts if p % 2]
        return named_fit("holdout", params, fitted, aside, self.weight, patience)

    def fold_fit(self, params: dict, fold: int, patience: int = 50) -> Fit:
        others = [p for p in self.parts if p // 2 != fold]
        return named_fit(f"fold {fold}", params, others, [2 * fold, 2 * fold + 1], self.weight, patience)


def named_fit(kind: str, params: dict, train: list[int], valid: list[int], weight: float, patience: int) -> Fit:
    """A fit named by its candidate, purpose and all settings, so a ledger never mixes up two fits."""
    settings = json.dumps([params, train, valid, weight, patience], sort_keys=True, default=str)
    name = f"{params.get('candidate_id')} {kind} {hashlib.sha1(settings.encode()).hexdigest()[:12]}"
    return Fit(name, params, train, valid, weight, patience)


def _fingerprint(spark: SparkSession, root: str, tables: list[str], settings: dict) -> str:
    """Key of a saved stage: input file sizes and times plus the settings."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [root]
    for name in tables:
        p = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            st = fs.getContentSummary(p)
            parts.append(f"{name}:{st.getLength()}:{fs.getFileStatus(p).getModificationTime()}")
    parts.append(json.dumps({"form": MODEL_FORM, **settings}, sort_keys=True, default=str))
    return hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()[:16]


def content_key(table: DataFrame) -> str:
    """Key of a table's rows in any order, so a saved stage is reused only for equal content."""
    digest = F.xxhash64(*table.columns).cast("decimal(38,0)")
    found = table.agg(F.count(F.lit(1)).alias("n"), F.sum(digest).alias("d"), F.sum(digest % 1_000_003).alias("e")).first()
    return hashlib.sha1(f"{MODEL_FORM}|{tuple(found)}".encode()).hexdigest()[:16]


def candidates(spark: SparkSession, root: str) -> list[dict]:
    """The stored hyperparameter candidates (a small fixed table) in id order."""
    rows = read_table(spark, root, "model_candidates").orderBy("candidate_id").collect()
    return [r.asDict() for r in rows]


def prepare(spark: SparkSession, table: DataFrame, k: int = 5) -> Prepared:
    """Split a training table by race and bin its training rows; fails without any."""
    checkpoint_dir(spark)
    table = table.checkpoint(eager=True)
    features.select_features(table)  # names the inputs that are missing, if any
    split = splits.group_split(table, "race_id").select("race_id", "n_rows", "is_test").checkpoint(eager=True)
    races = {r["is_test"]: r["n"] for r in split.groupBy("is_test").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not races.get(False):
        raise ValueError("the training table has no races to train on")
    train_groups = split.filter(~F.col("is_test")).select("race_id", "n_rows")
    aside = splits.validation_holdout(train_groups).select("race_id", "is_validation")
    part = (2 * F.col("fold") + F.col("is_validation").cast("int")).alias("part")
    parts = splits.group_kfold(train_groups, k).join(aside, "race_id").select("race_id", part)
    label = (F.col("finish") <= 3).cast("int").alias("label")
    data = (
        table.select("*", label).join(split.select("race_id", "is_test"), "race_id").join(parts, "race_id", "left")
        .checkpoint(eager=True)
    )
    train = data.filter(~F.col("is_test"))
    values = vocabulary_values(features.horse_number_vocabulary(table))
    return Prepared(data, boosting.pack(train, values), positive_weight(train), races[False], races.get(True, 0))


def grow(packed: Packed, fits: list[Fit], ledger: str) -> DataFrame:
    """Grow fits with their legs kept in the ledger folder; finished ones are read from it."""
    def legs() -> DataFrame:
        return read_parts(packed.spark, ledger, boosting.FIT_COLUMNS)

    def save(rows: DataFrame) -> DataFrame:
        publish_parquet(rows, ledger)
        return legs()

    return boosting.grow_fits(packed, fits, save, legs())


def fitted_model(packed: Packed, fit: Fit, ledger: str) -> tuple[Model, dict]:
    """The model of one fit up to its best round, with the grown fit itself."""
    grown = grow(packed, [fit], ledger).first().asDict()
    return Model.of_fit(packed.layout, fit, grown), grown


def cross_validated(prep: Prepared, cands: list[dict], ledger: str, k: int = 5) -> DataFrame:
    """Per candidate: number of folds and the mean AP and AUC over them, each fold scored by a
    model that learnt from the other folds and stopped on this one."""
    fits = {(c["candidate_id"], fold): prep.fold_fit(c, fold) for c in cands for fold in range(k)}
    scores = boosting.held_out_scores(prep.packed, list(fits.values()), grow(prep.packed, list(fits.values()), ledger))
    names = prep.data.sparkSession.createDataFrame(
        [(c, fold, fit.name) for (c, fold), fit in fits.items()], "candidate_id bigint, fold int, fit string"
    )
    return cv_summary_of(names.join(metrics.ranking_metrics(scores, by=["fit"]), "fit", "left"))


def held_out(prep: Prepared, cands: list[dict], ledger: str) -> tuple[DataFrame, dict[int, Fit]]:
    """Validation AUC per candidate, each fitted once, and the fits."""
    fits = {c["candidate_id"]: prep.holdout_fit(c) for c in cands}
    scores = boosting.held_out_scores(prep.packed, list(fits.values()), grow(prep.packed, list(fits.values()), ledger))
    names = prep.data.sparkSession.createDataFrame([(c, fit.name) for c, fit in fits.items()], "candidate_id bigint, fit string")
    found = names.join(metrics.ranking_metrics(scores, by=["fit"]), "fit", "left")
    return found.select("candidate_id", F.col("auc").alias("val_auc")), fits


@dataclass
class Trained:
    path: str
    model: Model


def train(
    spark: SparkSession, table: DataFrame, cands: list[dict], base: str, policy: str = "cv_ap", k: int = 5, ledger: str = ""
) -> Trained:
    """Search the candidates on a training table and save the chosen model under ``base``.

    ``cv_ap`` refits the candidate with the best mean AP over the folds; ``val_auc`` keeps the model with
    the best validation AUC as it is. Saved with it: the vocabulary, the scored test races, split
    counts, the search's figures, the winner's settings and a summary, written last.
    """
    prep = prepare(spark, table, k)
    ledger, settings = ledger or base + "/fits", {c["candidate_id"]: c for c in cands}
    if policy == "cv_ap":
        search = publish_parquet(cross_validated(prep, cands, ledger, k), base + "/search")
        best = choose_best(search, policy).first()
        fit = prep.holdout_fit(settings[best["candidate_id"]] if best else FALLBACK_PARAMS)
    else:
        search, fits = held_out(prep, cands, ledger)
        search = publish_parquet(search, base + "/search")
        best = choose_best(search, policy, metric="val_auc").first()
        fit = fits[best["candidate_id"]] if best else prep.holdout_fit(FALLBACK_PARAMS)
    model, _ = fitted_model(prep.packed, fit, ledger)
    path = model.save(spark, new_version(base))
    scored = model.score(prep.data, [*SCORE_KEYS, "is_test"]).checkpoint(eager=True)
    scored.filter("is_test").select(*SCORE_KEYS, "score").write.parquet(path + "/evaluation")
    importance_table(spark, path, model.layout.values).write.parquet(path + "/importance")
    search.write.parquet(path + "/search")
    spark.createDataFrame([tuple(fit.params.get(c.split()[0]) for c in CANDIDATE_COLUMNS.split(", "))], CANDIDATE_COLUMNS).write.parquet(
        path + "/settings"
    )
    auc = {r["is_test"]: r["auc"] for r in metrics.ranking_metrics(scored, by=["is_test"]).collect()}
    cv_ap = best["cv_ap"] if best and policy == "cv_ap" else None
    summary = [(prep.train_races, prep.test_races, auc.get(False), auc.get(True), cv_ap)]
    spark.createDataFrame(summary, SUMMARY_COLUMNS).write.parquet(path + "/summary")
    return Trained(path, model)


def _search_base(spark: SparkSession, root: str) -> str:
    """Where the searches over the held tables keep their stages and fits."""
    return store_path(spark, "top3_model", _fingerprint(spark, root, SOURCES, {}))


def train_top3(spark: SparkSession, root: str, policy: str = "cv_ap", force: bool = False) -> Trained:
    """Train and select the classifier, or load the newest complete saved one.

    ``force`` starts from the source tables and repeats every fit.
    """
    if policy not in SELECTION_POLICIES:
        raise ValueError(f"unknown selection policy {policy!r}; expected one of {SELECTION_POLICIES}")
    base = _search_base(spark, root)
    done = None if force else current_version(spark, f"{base}/{policy}", marker="summary/_SUCCESS")
    if done is not None:
        return Trained(done, Model.load(spark, done))
    table = _training_stage(spark, root, base, force)
    ledger = new_version(f"{base}/{policy}/forced") if force else ""
    return train(spark, table, candidates(spark, root), f"{base}/{policy}", policy, ledger=ledger)


def _training_stage(spark: SparkSession, root: str, base: str, force: bool = False) -> DataFrame:
    """The training table, restarting from the newest complete saved stage.

    Stages, latest first: the training table (CSV), then the enriched runner
    snapshot (Parquet, results with prior form), then the source tables. Each
    stage computed here is saved for the next run.
    """
    table_base, enriched_base = base + "/training_table", base + "/enriched"
    saved = None if force else current_version(spark, table_base)
    if saved is not None:
        return spark.read.schema(features.TRAINING_SCHEMA).option("header", True).csv(saved)
    enriched = None if force else read_current(spark, enriched_base)
    if enriched is None:
        results = read_table(spark, root, "race_results")
        if results.isEmpty():
            raise ValueError("no result rows to build from")
        enriched = publish_parquet(
            features.enrich_results_with_form(
                results.select(*features.TRAINING_INPUTS), read_table(spark, root, "horse_history")
            ),
            enriched_base,
        )
    rows = features.training_table_from_enriched(enriched).rows
    return publish_csv(rows, table_base, features.TRAINING_SCHEMA)


def importance_table(spark: SparkSession, path: str, values: list[int]) -> DataFrame:
    """Every model input with its split count and rank (count descending, then name)."""
    inputs = spark.createDataFrame([(name,) for name in feature_names(values)], "feature string")
    joined = inputs.join(split_counts(spark, path), "feature", "left").select(
        "feature", F.coalesce("importance", F.lit(0.0)).alias("importance")
    )
    # One row per model input (a few dozen), so a single ordered window is bounded.
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return joined.withColumn("importance_rank", F.row_number().over(w).cast("int"))


# ------------------------------------------------------------------ jobs

def train_top3_model(spark: SparkSession, root: str, policy: str = "cv_ap", force: bool = False) -> DataFrame:
    """Train (or reuse) the classifier; one row of race counts, train/test AUC and CV AP."""
    return spark.read.parquet(train_top3(spark, root, policy, force).path + "/summary")


def train_model_from_pages(spark: SparkSession, root: str, n: int = 40, seed: int = 1234) -> DataFrame:
    """From stored result and history pages to a saved model chosen among random candidates.

    Pages are parsed once and fits are keyed by the training table's content, so a run after new
    fetches parses only those, and trains again only if they changed the table.
    """
    table = training_table_with_pages(spark, root)
    base = store_path(spark, "model_from_pages", f"{content_key(table)} {n} {seed}")
    path = current_version(spark, base, marker="summary/_SUCCESS")
    if path is None:
        path = train(spark, table, draw_candidates(n, seed), base).path
    held = read_table(spark, root, "race_results").select("race_id")
    pages = table.select("race_id").distinct().join(held, "race_id", "left_anti").agg(F.count(F.lit(1)).alias("page_races"))
    one = spark.read.parquet(path + "/summary").join(pages, how="full").join(spark.read.parquet(path + "/settings"), how="full")
    return one.select(
        "train_races", "test_races", "page_races", "train_auc", "test_auc", "cv_ap",
        "num_leaves", "max_depth", "min_child_samples", "learning_rate", "n_estimators",
    )


def draw_search_candidates(spark: SparkSession, root: str, n: int = 40, seed: int = 1234) -> DataFrame:
    """New random settings for the search, numbered on from the stored candidates and saved."""
    last = read_table(spark, root, "model_candidates").agg(F.max("candidate_id")).first()[0]
    drawn = draw_candidates(n, seed, 0 if last is None else last + 1)
    rows = spark.createDataFrame([tuple(c.values()) for c in drawn], CANDIDATE_COLUMNS)
    return publish_parquet(rows, store_path(spark, "drawn_candidates", root))


def _searched(spark: SparkSession, root: str, drawn: bool) -> tuple[Prepared, list[dict], str]:
    base = _search_base(spark, root)
    cands = candidates(spark, root)
    more = read_current(spark, store_path(spark, "drawn_candidates", root)) if drawn else None
    if more is not None:
        cands += [r.asDict() for r in more.orderBy("candidate_id").collect()]
    return prepare(spark, _training_stage(spark, root, base)), cands, base


def search_cv(spark: SparkSession, root: str, drawn: bool = False) -> DataFrame:
    """Mean fold AP and AUC of every candidate on grouped 5-fold CV of the training races.

    ``drawn`` adds the candidates saved by ``draw_search_candidates``.
    """
    prep, cands, base = _searched(spark, root, drawn)
    found = cross_validated(prep, cands, base + "/cv_ap/fits")
    return found.select("candidate_id", F.col("n_folds").cast("int"), "cv_ap", "cv_auc")


def search_holdout(spark: SparkSession, root: str, drawn: bool = False) -> DataFrame:
    """Validation AUC of every candidate fitted once on one grouped holdout."""
    prep, cands, base = _searched(spark, root, drawn)
    found = held_out(prep, cands, base + "/val_auc/fits")[0].checkpoint(eager=True)
    best = choose_best(found, "val_auc", metric="val_auc").first()
    return found.withColumn("is_best", F.col("candidate_id") == F.lit(best["candidate_id"] if best else None).cast("long")).fillna(
        False, "is_best"
    )


def _single_fit(spark: SparkSession, root: str) -> tuple[Prepared, Fit, str]:
    """One fit with the fallback settings, and its ledger."""
    base = _search_base(spark, root)
    prep = prepare(spark, _training_stage(spark, root, base))
    return prep, prep.holdout_fit(FALLBACK_PARAMS), base + "/single/fits"


def fit_classifier(spark: SparkSession, root: str) -> DataFrame:
    """One class-weighted fit with early stopping on the validation races, against the odds alone."""
    prep, fit, ledger = _single_fit(spark, root)
    model, grown = fitted_model(prep.packed, fit, ledger)
    aside = prep.data.filter(F.col("part") % 2 == 1)
    scored = model.score(aside, [*SCORE_KEYS, "odds"]).checkpoint(eager=True)
    auc = metrics.ranking_metrics(scored).first()["auc"]
    market = metrics.ranking_metrics(scored.withColumn("score", F.try_divide(F.lit(1.0), "odds"))).first()["auc"]
    rounds = len(grown["train_loss"])
    row = (len(model.forest.trees), rounds, fit.rounds, float(prep.weight), grown["valid_loss"][len(model.forest.trees) - 1], auc, market)
    return spark.createDataFrame(
        [row], "trees int, rounds int, round_limit int, positive_weight double, valid_loss double, val_auc double, odds_auc double"
    )


def training_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Loss after each boosting round on fitted and set-aside races; the best round's model is saved."""
    prep, fit, ledger = _single_fit(spark, root)
    model, _ = fitted_model(prep.packed, fit, ledger)
    model.save(spark, new_version(ledger.removesuffix("/fits")))
    rounds = boosting.latest_legs(read_parts(spark, ledger, boosting.FIT_COLUMNS)).filter(F.col("fit") == fit.name)
    losses = rounds.select(F.posexplode(F.arrays_zip("train_loss", "valid_loss")).alias("at", "loss"))
    return losses.select(
        (F.col("at") + 1).alias("round"), "loss.train_loss", "loss.valid_loss",
        (F.col("at") + 1 == len(model.forest.trees)).alias("is_best"),
    )


def _test_rows(spark: SparkSession, root: str) -> DataFrame:
    table = training_table(spark, root)
    split = splits.group_split(table, "race_id").filter(F.col("is_test")).select("race_id")
    return table.join(split, "race_id", "left_semi").withColumn("label", (F.col("finish") <= 3).cast("int"))


def usable_model(spark: SparkSession, root: str) -> Trained:
    """The newest complete saved model of these tables, or else one fit, saved with its vocabulary.

    A model chosen by a finished search is preferred to a single fit.
    """
    base = _search_base(spark, root)
    for policy in SELECTION_POLICIES:
        done = current_version(spark, f"{base}/{policy}", marker="summary/_SUCCESS")
        if done is not None:
            return Trained(done, Model.load(spark, done))
    done = current_version(spark, base + "/single", marker="vocabulary/_SUCCESS")
    if done is None:
        prep, fit, ledger = _single_fit(spark, root)
        done = fitted_model(prep.packed, fit, ledger)[0].save(spark, new_version(base + "/single"))
    return Trained(done, Model.load(spark, done))


def score_runners(spark: SparkSession, root: str) -> DataFrame:
    """Test-race runners scored by the trained model, with the true label."""
    return usable_model(spark, root).model.score(_test_rows(spark, root), SCORE_KEYS)


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Model inputs by descending split count."""
    trained = usable_model(spark, root)
    return importance_table(spark, trained.path, trained.model.layout.values)


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Scores of test runners from the trained model and from its saved copy loaded back.

    The copy becomes the current version, in place of any earlier one.
    """
    trained = usable_model(spark, root)
    base = store_path(spark, "roundtrip_model", root)
    trained.model.save(spark, new_version(base))
    loaded = Model.load(spark, current_version(spark, base, marker="vocabulary/_SUCCESS"))
    before = trained.model.score(_test_rows(spark, root), SCORE_KEYS[:2]).withColumnRenamed("score", "score_saved")
    after = loaded.score(_test_rows(spark, root), SCORE_KEYS[:2]).withColumnRenamed("score", "score_loaded")
    return before.join(after, SCORE_KEYS[:2])


def evaluate_saved_model(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Pooled AUC, AP and top-three hits of the saved model on the test races."""
    scored = score_runners(spark, root).checkpoint(eager=True)
    ranked = metrics.ranking_metrics(scored).select("auc", "ap")
    counts = scored.agg(F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum("label"), F.lit(0)).cast("long").alias("positives"))
    hits = metrics.topk_hits(scored, k).select("hits", "total")
    r, c, h = ranked.first(), counts.first(), hits.first()
    return spark.createDataFrame(
        [(c["n_rows"], c["positives"], r["auc"], r["ap"], h["hits"], h["total"])],
        "n_rows bigint, positives bigint, auc double, ap double, hits bigint, total bigint",
    )


def predict_race_cards(
    spark: SparkSession, root: str, form: str = "career", strategy: str = "top_k", k: int = 7,
    threshold: float | None = 0.5, pattern: str = hist_ops.DEFAULT_TARGET_PATTERN,
    card_source: str = "entries",
) -> DataFrame:
    """Ranked picks for every runner on upcoming cards, scored by the saved model.

    Cards come from the captured lines (``card_source="entries"``) or from the
    rendered card pages (``"pages"``). The report is also written sorted by race
    and rank, so each race's lines are contiguous and in rank order.
    """
    if form not in ("career", "prior"):
        raise ValueError(f"unknown form {form!r}; expected 'career' or 'prior'")
    ranking.pick_flag(strategy, k, threshold)
    model = usable_model(spark, root).model
    if card_source == "entries":
        lines = card_ops.card_runners(read_table(spark, root, "card_entries"))
    elif card_source == "pages":
        lines = card_rows_from_pages(read_table(spark, root, "card_pages"))
    else:
        raise ValueError(f"unknown card source {card_source!r}; expected 'entries' or 'pages'")
    if lines.isEmpty():
        raise ValueError("the race card is empty")
    prepared = card_ops.prepare_named_card(lines, keep=["horse_name", "odds_raw"])
    history = hist_ops.form_for_runners(read_table(spark, root, "horse_history"), prepared)
    form_rows = hist_ops.career_form(history) if form == "career" else hist_ops.prior_form(history, pattern)
    inputs = attach_by_key(prepared, form_rows, "horse_id", features.FORM_COLUMNS)
    # Each card line carries its own report columns through scoring.
    scored = model.score(inputs, ["race_id", "horse_number", "horse_name", "odds_raw", "popularity"])
    report = ranking.add_picks(ranking.rank_in_race(scored), strategy, k, threshold).select(*REPORT_COLUMNS)
    return write_report(report, store_path(spark, "card_reports", root))


def predict_from_pages(spark: SparkSession, root: str, k: int = 7) -> DataFrame:
    """Ranked picks for races known only from stored card pages, with form from each horse's newest history.

    Every kept card line gets a row, also when horse numbers repeat or can't be read. Unreadable card and
    history pages are quarantined; the report is written with each race's lines together, in rank order.
    """
    base = store_path(spark, "page_predictions", root)
    named = card_rows_from_pages(read_table(spark, root, "card_pages"), base + "/cards").checkpoint(eager=True)
    if named.isEmpty():
        raise ValueError("no card line remains")
    # A race's lines come from one page, so a window per race is bounded.
    line = (F.row_number().over(Window.partitionBy("race_id").orderBy("row_pos")) - 1).alias("line")
    named = named.select("*", line).withColumn("horse_number", parse_finish("horse_number_raw"))
    prepared = card_ops.prepare_named_card(named, keep=["line", "horse_name"])
    history = hist_ops.form_for_runners(newest_history_rows(spark, root), prepared)
    inputs = attach_by_key(prepared, hist_ops.career_form(history), "horse_id", features.FORM_COLUMNS)
    columns = ["race_id", "line", "horse_number", "horse_id", "horse_name", *features.NUMERIC_FEATURES]
    scored = usable_model(spark, root).model.score(inputs, columns)
    order = Window.partitionBy("race_id").orderBy(F.desc("score"), F.asc_nulls_last("horse_number"), "line")
    ranked = scored.withColumn("pred_rank", F.row_number().over(order)).withColumn("pick", F.col("pred_rank") <= k)
    return write_report(ranked, base + "/report")
