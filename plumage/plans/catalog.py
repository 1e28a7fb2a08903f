"""Named queries over a folder of profile tables.

Each function takes a session and a folder holding ``profile_records``,
``profile_arrivals``, ``export_lines`` and ``predictions`` as Parquet and
returns a DataFrame.  Jobs that write tables or stream checkpoints put them
in a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.functions import dates
from plumage.functions.registry import register_functions
from plumage.functions.values import fill_missing, hex_to_int
from plumage.operators import accounts
from plumage.operators import cleaning as cl
from plumage.operators import dictionary as dic
from plumage.operators import evaluation as ev
from plumage.operators import models as md
from plumage.operators import posts as po
from plumage.operators import text as tx
from plumage.operators import wordsets
from plumage.operators.drift import feature_drift as drift_of_features
from plumage.operators.features import TEXT_AND_CATEGORY, FeatureSpec, as_array, fit_features
from plumage.operators.split import hash_split, random_split, test_rows, train_rows
from plumage.plans import jobs, selection
from plumage.schema import CALENDAR_COLUMNS, KEY, NUMERIC_COLUMNS
from plumage.session import run_folder, spread, write_table
from plumage.sources import csv as csvs
from plumage.sources import repair
from plumage.sources.scan import field_count as field_count_column
from plumage.sources.sinks import write_records
from plumage.streaming import arrivals as sa
from plumage.streaming import metrics as sm
from plumage.streaming.common import read_latest, read_newest_rows

# Class names of the stored predictions, in index order.
PREDICTION_LABELS = ("female", "male", "brand")


def table_path(sf_dir: str, name: str) -> str:
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def profile_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return table(spark, sf_dir, "profile_records")


def cleaned(spark: SparkSession, sf_dir: str, compat: bool = False) -> DataFrame:
    return cl.clean_profiles(profile_records(spark, sf_dir), compat=compat)


def _date_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct texts of both date columns, null as one value."""
    records = profile_records(spark, sf_dir)
    return records.select(F.explode(F.array("created", "tweet_created")).alias("raw")).distinct()


# Dates -----------------------------------------------------------------

def parse_timestamp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strict month/day/year hour:minute reading of every distinct date text."""
    return _date_texts(spark, sf_dir).select("raw", dates.parse_timestamp("raw").alias("ts"))


def parse_timestamp_compat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lenient, minute-and-month-swapped reading of every distinct date text."""
    return _date_texts(spark, sf_dir).select(
        "raw", dates.parse_timestamp("raw", compat=True).alias("ts"))


def _date_part(spark, sf_dir, name):
    ts = dates.parse_timestamp_ntz("raw")
    return _date_texts(spark, sf_dir).select("raw", dates.calendar_parts(ts)[name].alias(name))


def epoch_millis(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _date_part(spark, sf_dir, "epoch")


def day_of_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _date_part(spark, sf_dir, "day_of_week")


def hour_of_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _date_part(spark, sf_dir, "hour_of_day")


def month_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _date_part(spark, sf_dir, "month_of_year")


def day_of_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _date_part(spark, sf_dir, "day_of_year")


def _calendar(spark, sf_dir, compat):
    records = profile_records(spark, sf_dir)
    cols = {}
    for source, prefix in (("created", "account_created_"), ("tweet_created", "tweet_created_")):
        cols.update(dates.calendar_columns(source, prefix, compat))
    return records.select(KEY, *[cols[c].alias(c) for c in CALENDAR_COLUMNS])


def calendar_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten calendar features of every record, strict date reading."""
    return _calendar(spark, sf_dir, False)


def calendar_features_compat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten calendar features of every record, lenient date reading."""
    return _calendar(spark, sf_dir, True)


# Per-value cleaning ----------------------------------------------------

def cast_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cl.cast_numeric(profile_records(spark, sf_dir).select(KEY, *NUMERIC_COLUMNS))


def keep_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cl.keep_labels(profile_records(spark, sf_dir).select(KEY, "gender"))


def project_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cl.project_columns(profile_records(spark, sf_dir))


def fill_missing_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct time zone and its filled level."""
    zones = profile_records(spark, sf_dir).select(F.col("user_timezone").alias("raw")).distinct()
    return zones.select("raw", fill_missing("raw").alias("filled"))


def hex_to_int_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct colour text and its integer value."""
    records = profile_records(spark, sf_dir)
    raw = records.select(F.explode(F.array("link_color", "sidebar_color")).alias("raw")).distinct()
    return raw.select("raw", hex_to_int("raw").alias("value"))


def derive_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    derived = cl.derive_columns(profile_records(spark, sf_dir))
    return derived.select(KEY, "user_timezone", "link_color", "sidebar_color", *CALENDAR_COLUMNS)


def sql_functions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The derived columns computed by named SQL functions from SQL text."""
    register_functions(spark)
    parts = ", ".join(
        f"{fn}({src}) AS {prefix}{part}"
        for src, prefix in (("created", "account_created_"), ("tweet_created", "tweet_created_"))
        for fn, part in (("epoch_millis", "epoch"), ("hour_of_day", "hour_of_day"),
                         ("month_index", "month_of_year"), ("day_of_week", "day_of_week"),
                         ("day_of_year", "day_of_year")))
    return spark.sql(
        "SELECT unit_id, fill_missing(user_timezone) AS user_timezone, "
        "hex_to_int(link_color) AS link_color, hex_to_int(sidebar_color) AS sidebar_color, "
        f"{parts} FROM {{records}}", records=profile_records(spark, sf_dir))


def drop_incomplete(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cl.clean_without_labels(profile_records(spark, sf_dir))


def clean_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cleaned profile table, written and read back."""
    return write_table(cleaned(spark, sf_dir), f"{run_folder(spark, 'clean_profiles')}/table")


def clean_profiles_compat(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaned(spark, sf_dir, compat=True)


def dedupe_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct cleaned record once, with the number of its copies."""
    return cl.fold_copies(cleaned(spark, sf_dir))


def preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cl.preview(cleaned(spark, sf_dir))


# Splits and dictionaries -----------------------------------------------

def hash_split_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hash_split(cleaned(spark, sf_dir)).select(KEY, "split")


def random_split_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return random_split(cleaned(spark, sf_dir)).select(KEY, "split")


def label_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dic.fit_dictionary(cleaned(spark, sf_dir), "gender").withColumnRenamed("level", "label")


def timezone_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dic.fit_dictionary(train_rows(hash_split(cleaned(spark, sf_dir))), "user_timezone")


def category_bins_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dic.category_bins_check(train_rows(hash_split(cleaned(spark, sf_dir))),
                                   ["user_timezone"])


def index_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    clean = cleaned(spark, sf_dir)
    return dic.index_column(clean.select(KEY, "gender"), "gender",
                            dic.fit_dictionary(clean, "gender"), "label")


def index_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = hash_split(cleaned(spark, sf_dir))
    return dic.index_column(rows.select(KEY, "user_timezone"), "user_timezone",
                            dic.fit_dictionary(train_rows(rows), "user_timezone"), "ind_user_timezone")


def decode_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    preds = table(spark, sf_dir, "predictions")
    return dic.decode_label(preds.select("pred_id", "prediction"), PREDICTION_LABELS)


# Evaluation ------------------------------------------------------------

def predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return table(spark, sf_dir, "predictions")


def confusion_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    counts = ev.confusion_counts(test_rows(predictions(spark, sf_dir)), by=("model",))
    return counts.select("model", "label", "prediction",
                         dic.decode_column("prediction", PREDICTION_LABELS).alias("predicted_label"),
                         "count")


def confusion_counts_by_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ev.confusion_counts(predictions(spark, sf_dir))


def weighted_f1(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ev.metric(predictions(spark, sf_dir), "weighted_f1")


def weighted_precision(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ev.metric(predictions(spark, sf_dir), "weighted_precision")


def weighted_recall(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ev.metric(predictions(spark, sf_dir), "weighted_recall")


def accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ev.metric(predictions(spark, sf_dir), "accuracy")


def model_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The metrics report of the stored predictions, written as a table."""
    report = ev.model_report(predictions(spark, sf_dir))
    return write_table(report, f"{run_folder(spark, 'model_report')}/report")


def per_class_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ev.per_class_metrics(ev.confusion_counts(predictions(spark, sf_dir)))


def overfit_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ev.overfit_gap(ev.model_report(predictions(spark, sf_dir)))


def majority_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ev.majority_baseline(ev.confusion_counts(predictions(spark, sf_dir)))


def scored_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    return table(spark, sf_dir, "scored_probabilities")


def log_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How good each model's class probabilities are, not only its choices."""
    return ev.log_loss(scored_probabilities(spark, sf_dir))


def probability_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often a class that was given some probability is the true one."""
    return ev.calibration(scored_probabilities(spark, sf_dir), len(PREDICTION_LABELS))


# Text features ---------------------------------------------------------

def _term_frequencies(spark, sf_dir):
    clean = spread(cleaned(spark, sf_dir))
    stages = tx.term_frequency_stages("text") + tx.term_frequency_stages("description")
    out = clean
    for stage in stages:
        out = stage.transform(out)
    return out


def tokenize(spark: SparkSession, sf_dir: str) -> DataFrame:
    tf = _term_frequencies(spark, sf_dir)
    return tx.long_form(tf, {"text": "text_tokens", "description": "description_tokens"},
                        name="tokens")


def remove_stop_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    tf = _term_frequencies(spark, sf_dir)
    return tx.long_form(tf, {"text": "text_words", "description": "description_words"},
                        name="words")


def hashing_tf(spark: SparkSession, sf_dir: str) -> DataFrame:
    tf = _term_frequencies(spark, sf_dir)
    return tx.bucket_rows(tf, {"text": "text_tf", "description": "description_tf"})


def _split_counts(spark, sf_dir, name):
    """Split rows with hashed term counts of both text columns, written once."""
    rows = spread(hash_split(cleaned(spark, sf_dir)))
    counts = tx.term_counts(rows).select(KEY, "split", "text_tf", "description_tf")
    return write_table(counts, f"{run_folder(spark, name)}/counts")


def _idf(counts, fit_on_all):
    return tx.fit_text_features(None, counts=counts if fit_on_all else train_rows(counts))


def idf_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tx.idf_table(_idf(_split_counts(spark, sf_dir, "idf_weights"), False), spark)


def _tf_idf(spark, sf_dir, fit_on_all):
    counts = _split_counts(spark, sf_dir, "tf_idf")
    weights = tx.idf_table(_idf(counts, fit_on_all), spark)
    long = tx.bucket_rows(counts, {"text": "text_tf", "description": "description_tf"})
    # The weight table has sources * num_features rows, a bound known in advance.
    joined = long.join(F.broadcast(weights), ["source", "bucket"])
    return joined.select(KEY, "source", "bucket", (F.col("tf") * F.col("weight")).alias("value"))


def tf_idf(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _tf_idf(spark, sf_dir, False)


def tf_idf_compat(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _tf_idf(spark, sf_dir, True)


# Feature pipeline and models -------------------------------------------

def _model_input(spark, sf_dir, name, spec=FeatureSpec(), fit_on_all=False, compat=False):
    return jobs.prepare_model_input(cleaned(spark, sf_dir, compat), run_folder(spark, name),
                                    spec, fit_on_all)


def fitted_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    clean = cleaned(spark, sf_dir)
    rows = jobs.split_rows(clean, run_folder(spark, "fitted_features"))
    fitted = fit_features(rows, train_rows(rows))
    return fitted.transform(rows).select(KEY, "label", "ind_user_timezone",
                                         as_array("text_features"), as_array("description_features"))


def assemble_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    mi = _model_input(spark, sf_dir, "assemble_features")
    return mi.rows.select(KEY, "label", as_array("features"))


def clean_and_featurize(spark: SparkSession, sf_dir: str) -> DataFrame:
    mi = _model_input(spark, sf_dir, "clean_and_featurize")
    return mi.rows.select(KEY, "label", "split", as_array("features"))


def decision_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    mi = _model_input(spark, sf_dir, "decision_tree")
    tree = jobs.fit_models(mi, ("decision_tree",))["decision_tree"]
    return md.predict(tree, test_rows(mi.rows), mi.fitted.labels, (KEY, "label"))


def random_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    mi = _model_input(spark, sf_dir, "random_forest")
    forest = jobs.fit_models(mi, ("random_forest",))["random_forest"]
    return md.predict(forest, test_rows(mi.rows), mi.fitted.labels, (KEY, "label"))


def score_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    mi = _model_input(spark, sf_dir, "score_profiles")
    tree = jobs.fit_models(mi, ("decision_tree",))["decision_tree"]
    return md.score(tree, mi.rows, mi.fitted.labels, (KEY, "split", "label"))


def flagship_tree_confusion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Held-out confusion counts of a tree on post-text TF-IDF and time zone."""
    mi = _model_input(spark, sf_dir, "flagship_tree_confusion", TEXT_AND_CATEGORY)
    tree = jobs.fit_models(mi, ("decision_tree",))["decision_tree"]
    scored = md.predict(tree, test_rows(mi.rows), mi.fitted.labels, ("label",))
    return scored.groupBy("label", "prediction", "predicted_label").agg(
        F.count(F.lit(1)).alias("count"))


def train_and_compare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tree and forest, fitted on training rows, reported on both splits."""
    return jobs.train_and_compare(cleaned(spark, sf_dir), run_folder(spark, "train_and_compare"))


def train_and_compare_compat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The literal run: lenient dates, dictionaries and IDF fitted on all rows."""
    return jobs.train_and_compare(cleaned(spark, sf_dir, compat=True),
                                  run_folder(spark, "train_and_compare_compat"),
                                  fit_on_all=True, forest_seed=md.FOREST_SEED)


def score_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Arrivals scored by a tree fitted on the labelled records."""
    mi, tree = jobs.fit_tree(cleaned(spark, sf_dir), run_folder(spark, "score_arrivals"))
    arrivals = cl.clean_profiles(table(spark, sf_dir, "profile_arrivals"),
                                 passthrough=("arrived_at",))
    features = mi.fitted.transform(arrivals)
    return md.predict(tree, features, mi.fitted.labels, (KEY, "arrived_at"))


def feature_importances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which slots the tree and the forest, fitted on training rows, rely on."""
    mi = _model_input(spark, sf_dir, "feature_importances")
    models = jobs.fit_models(mi)
    return md.feature_importances(models, mi.fitted.spec.slot_names(), spark)


def account_label_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per account, the records whose crowd label disagrees with the account's majority."""
    return accounts.account_label_conflicts(profile_records(spark, sf_dir))


def account_split_leakage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accounts with records in both the training and the test split."""
    clean = cl.clean_profiles(profile_records(spark, sf_dir), passthrough=("handle",))
    return accounts.split_leakage(hash_split(clean))


def accuracy_on_new_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Both models on held-out records of accounts that are new to them, and of known ones."""
    clean = cl.clean_profiles(profile_records(spark, sf_dir), passthrough=("handle",))
    mi = jobs.prepare_model_input(clean, run_folder(spark, "accuracy_on_new_accounts"), keep=("handle",))
    predicted = jobs.predictions(jobs.fit_models(mi), mi, (KEY, "split", "label", "handle"))
    return accounts.accuracy_by_familiarity(predicted, mi.train)


def _words_of_accounts(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, dict[str, str]]:
    """Cleaned rows with their words, and the column of words of each text source."""
    clean = cl.clean_profiles(profile_records(spark, sf_dir), passthrough=("handle",))
    return (tx.term_counts(spread(clean.where("handle is not null"))),
            {s: tx.TextColumns(s).words for s in ("text", "description")})


def class_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words that mark the accounts of each class."""
    return accounts.class_terms(*_words_of_accounts(spark, sf_dir))


def class_word_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two or three words that together mark the accounts of a class."""
    return wordsets.class_word_sets(*_words_of_accounts(spark, sf_dir))


def lookalike_handles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accounts whose handle is one character away from a busier one's."""
    return accounts.lookalike_handles(profile_records(spark, sf_dir))


def profile_at_post_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every post with what the arrivals had shown of its account by then."""
    return accounts.profile_at_post_time(profile_records(spark, sf_dir), table(spark, sf_dir, "profile_arrivals"))


def tune_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Settings of tree and forest compared by cross-validation, the best one measured on held-out rows."""
    return selection.tune_models(cleaned(spark, sf_dir), run_folder(spark, "tune_models"))


def suspect_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Labelled records whose class is probably another one."""
    return selection.suspect_labels(cleaned(spark, sf_dir), run_folder(spark, "suspect_labels"))


def _arrived_profiles(spark, sf_dir, work):
    return write_table(sa.current_profiles(table(spark, sf_dir, "profile_arrivals")), f"{work}/current_profiles")


def refresh_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The forest against one that has also learnt from arrivals, on held-out arrivals."""
    work = run_folder(spark, "refresh_model")
    return selection.refresh_model(cleaned(spark, sf_dir), _arrived_profiles(spark, sf_dir, work), work)


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far arrived profiles have moved from the training rows, per model input."""
    training = train_rows(hash_split(cleaned(spark, sf_dir)))
    return drift_of_features(training, _arrived_profiles(spark, sf_dir, run_folder(spark, "feature_drift")))


# Export lines ----------------------------------------------------------

def export_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return table(spark, sf_dir, "export_lines")


def field_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    lines = export_lines(spark, sf_dir)
    return lines.select("file", "line_no", field_count_column("line").alias("fields"))


def repair_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repair.repair_records(export_lines(spark, sf_dir))


def repair_records_compat(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repair.repair_records_compat(export_lines(spark, sf_dir))


def repair_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repair.repair_rejects(export_lines(spark, sf_dir))


def write_repaired_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    records = repair.repair_records_compat(export_lines(spark, sf_dir))
    return write_records(records, f"{run_folder(spark, 'write_repaired_records')}/records")


def csv_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    lines = export_lines(spark, sf_dir)
    return csvs.parse_records(repair.repair_records(lines, with_header=True))


def csv_scan_inferred(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repaired records written as header-less CSV and read back with inferred types."""
    lines = export_lines(spark, sf_dir)
    headers = csvs.header_names(lines)
    csvs.check_headers(headers)
    names = [r.names for r in headers.select("names").distinct().limit(2).collect()]
    if len(names) != 1:
        raise ValueError("export files disagree on their header; parse them with csv_scan")
    folder = f"{run_folder(spark, 'csv_scan_inferred')}/records"
    write_records(repair.repair_records(lines), folder)
    return csvs.infer_types(csvs.read_records(spark, folder, names[0]))


# Streams ---------------------------------------------------------------

def _stream_paths(spark, name):
    work = run_folder(spark, name)
    return f"{work}/table", f"{work}/checkpoint"


def stream_clean_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All arrivals cleaned as a stream."""
    schema = table(spark, sf_dir, "profile_arrivals").schema
    out, ckpt = _stream_paths(spark, "stream_clean_arrivals")
    sa.clean_arrivals_stream(spark, table_path(sf_dir, "profile_arrivals"), schema, out, ckpt)
    return spark.read.parquet(out)


def stream_score_arrivals(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """All arrivals scored as a stream by a saved tree.

    A later call with the same ``work`` folder goes on where the last one
    ended, with the same model; by default each call starts afresh.
    """
    work = work or run_folder(spark, "stream_score_arrivals")

    def fit() -> sa.ArrivalScorer:
        mi, tree = jobs.fit_tree(cleaned(spark, sf_dir), run_folder(spark, "stream_score_arrivals"))
        return sa.ArrivalScorer(mi.fitted.model, tree, mi.fitted.labels)

    schema = table(spark, sf_dir, "profile_arrivals").schema
    sa.score_arrivals_stream(spark, sa.ArrivalScorer.saved(spark, f"{work}/model", fit),
                             table_path(sf_dir, "profile_arrivals"), schema, f"{work}/table", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/table")


def _saved_forest(spark: SparkSession, sf_dir: str, work: str | None) -> sa.ArrivalScorer:
    """The forest saved in ``work``, or one fitted on the training rows."""
    def fit() -> sa.ArrivalScorer:
        mi = _model_input(spark, sf_dir, "saved_forest")
        forest = jobs.fit_models(mi, ("random_forest",))["random_forest"]
        return sa.ArrivalScorer(mi.fitted.model, forest, mi.fitted.labels)

    return sa.ArrivalScorer.saved(spark, f"{work or run_folder(spark, 'saved_forest')}/model", fit)


def classify_unlabelled_profiles(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """A class for every record without an accepted label, from a saved forest.

    A later call with the same ``work`` folder reuses the forest, its
    dictionaries and text weights; by default each call fits them afresh.
    """
    return _saved_forest(spark, sf_dir, work).classify_unlabelled(profile_records(spark, sf_dir))


def classify_accounts(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """A class for every account from all its records; ``work`` as in ``classify_unlabelled_profiles``."""
    return _saved_forest(spark, sf_dir, work).classify_accounts(profile_records(spark, sf_dir))


def stream_current_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every arriving record once, in its latest delivered state, kept as a stream."""
    schema = table(spark, sf_dir, "profile_arrivals").schema
    out, ckpt = _stream_paths(spark, "stream_current_profiles")
    sa.current_profiles_stream(spark, table_path(sf_dir, "profile_arrivals"), schema, out, ckpt)
    return sa.read_current_profiles(spark, out)


def stream_profile_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every delivery that added, changed or removed a cleaned profile, kept as a stream."""
    schema = table(spark, sf_dir, "profile_arrivals").schema
    out, ckpt = _stream_paths(spark, "stream_profile_changes")
    sa.profile_changes_stream(spark, table_path(sf_dir, "profile_arrivals"), schema, out, ckpt)
    return read_newest_rows(spark, out, KEY)


def stream_confusion_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Confusion counts of all predictions, kept as a stream."""
    schema = predictions(spark, sf_dir).schema
    out, ckpt = _stream_paths(spark, "stream_confusion_counts")
    sm.confusion_counts_stream(spark, table_path(sf_dir, "predictions"), schema, out, ckpt)
    return read_latest(spark, out)


def stream_model_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The metrics report of all predictions, kept as a stream."""
    schema = predictions(spark, sf_dir).schema
    out, ckpt = _stream_paths(spark, "stream_model_report")
    sm.model_report_stream(spark, table_path(sf_dir, "predictions"), schema, out, ckpt)
    return read_latest(spark, out)


def arrival_lateness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day, how many records arrived and how many of them late, kept as a stream."""
    schema = table(spark, sf_dir, "profile_arrivals").schema
    out, ckpt = _stream_paths(spark, "arrival_lateness")
    sa.lateness_stream(spark, table_path(sf_dir, "profile_arrivals"), schema, out, ckpt)
    return read_latest(spark, out)


def _streamed_posts(spark, sf_dir, name):
    schema = table(spark, sf_dir, "profile_arrivals").schema
    out, ckpt = _stream_paths(spark, name)
    sa.posts_stream(spark, table_path(sf_dir, "profile_arrivals"), schema, out, ckpt)
    return read_newest_rows(spark, out, KEY)


def posting_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """When each account posts in quick succession, from posts kept as a stream."""
    return po.posting_bursts(_streamed_posts(spark, sf_dir, "posting_bursts"))


def trending_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words that most more accounts use than the week before, from posts kept as a stream."""
    return po.trending_words(_streamed_posts(spark, sf_dir, "trending_words"))


__all__ = [n for n in dir() if not n.startswith("_")]
