"""Profile records arriving as a stream: cleaning and scoring.

Cleaning is per row and stateless, so no watermark is set and no row is
dropped for arriving late; redeliveries stay as repeated rows with their own
arrival time.  Output goes through the file sink, whose commit log makes the
append exactly once across restarts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumage.functions.dates import parse_timestamp
from plumage.operators.cleaning import cast_numeric, clean_profiles, derive_columns, loss_reason
from plumage.operators.dictionary import decode_column
from plumage.operators.models import predict, score
from plumage.operators.posts import read_posts
from plumage.schema import CLASSES, CLEAN_COLUMNS, KEY, LABEL, USED_COLUMNS
from plumage.session import exists, move
from plumage.streaming.common import batch_writer, read_newest_rows, read_table_stream, run


def clean_arrivals(arrivals: DataFrame, arrival_column: str = "arrived_at") -> DataFrame:
    """Clean each arriving row by the batch rules, keeping its arrival time."""
    return clean_profiles(arrivals, passthrough=(arrival_column,))


def clean_arrivals_stream(spark: SparkSession, path: str, schema: StructType, table: str,
                          checkpoint: str,
                          max_files_per_trigger: int | None = None, wait: bool = True):
    stream = clean_arrivals(read_table_stream(spark, path, schema, max_files_per_trigger))
    query = (stream.writeStream.format("parquet").option("path", table)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    return run(query) if wait else query


def lateness(arrivals: DataFrame, hours: int = 48) -> DataFrame:
    """``(day, arrivals, dated, late, late_share)`` per UTC day of arrival.

    ``dated`` arrivals have a readable post time; those that came more than
    ``hours`` after it are ``late``.
    """
    arrived = F.unix_micros("arrived_at")
    posted = F.unix_micros(parse_timestamp("tweet_created"))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(arrived / 86_400_000_000).cast("int"))
    counted = (arrivals.select(day.alias("day"), posted.alias("posted"), (arrived - posted).alias("delay"))
               .groupBy("day").agg(F.count(F.lit(1)).alias("arrivals"), F.count("posted").alias("dated"),
                                   F.count_if(F.col("delay") > hours * 3_600_000_000).alias("late")))
    return counted.withColumn("late_share", F.col("late") / F.nullif("dated", F.lit(0)))


def latest_states(arrivals: DataFrame, arrival_column: str = "arrived_at") -> DataFrame:
    """Each record once, as it was delivered last; states that arrived at the same time go by their values."""
    state = F.struct(arrival_column, *USED_COLUMNS)
    return arrivals.groupBy(KEY).agg(F.max(state).alias("state")).select(KEY, "state.*")


def current_profiles(arrivals: DataFrame, arrival_column: str = "arrived_at") -> DataFrame:
    """Each record once, cleaned, in the state that was delivered last.

    A record whose last state fails the cleaning rules is absent, even if an
    earlier one passed.
    """
    return clean_profiles(latest_states(arrivals, arrival_column), passthrough=(arrival_column,))


def deliveries(arrivals: DataFrame, arrival_column: str = "arrived_at") -> DataFrame:
    """Each record with all its deliveries: arrival time and cleaned state, null where it fails the cleaning rules."""
    clean = derive_columns(cast_numeric(arrivals.withColumn("_kept", loss_reason().isNull())))
    state = F.when(F.col("_kept"), F.struct(*CLEAN_COLUMNS[1:]))
    return (clean.select(KEY, F.struct(arrival_column, state.alias("state")).alias("delivery"))
            .groupBy(KEY).agg(F.collect_set("delivery").alias("deliveries")))


def profile_changes(delivered: DataFrame, arrival_column: str = "arrived_at") -> DataFrame:
    """The deliveries of ``deliveries`` that changed their record's cleaned state.

    ``change`` is ``added``, ``changed`` or ``removed``; a removed profile has
    null in all other columns.
    """
    known = lambda delivery: delivery["state"].isNotNull()
    ordered = F.array_sort("deliveries")
    before = lambda i: F.when(i > 0, F.col("ordered")[F.greatest(i - 1, F.lit(0))]["state"])
    marked = F.transform("ordered", lambda d, i: F.struct(
        d[arrival_column].alias(arrival_column),
        F.when(before(i).isNull() & known(d), "added").when(before(i).isNotNull() & ~known(d), "removed")
        .when(before(i) != d["state"], "changed").alias("change"), d["state"].alias("state")))
    return (delivered.withColumn("ordered", ordered)
            .select(KEY, F.inline(F.filter(marked, lambda m: m["change"].isNotNull())))
            .select(KEY, arrival_column, "change", "state.*"))


def _keep_whole(result: DataFrame, table: str, checkpoint: str, wait: bool):
    """Write the whole result of a streaming aggregation as a new version after each batch."""
    query = (result.writeStream.outputMode("complete").foreachBatch(batch_writer(table))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return run(query) if wait else query


def lateness_stream(spark: SparkSession, path: str, schema: StructType, table: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, wait: bool = True):
    """Keep the lateness of all days so far in ``table``; late rows correct their day.

    State is one row per day, so no day is ever closed.
    """
    return _keep_whole(lateness(read_table_stream(spark, path, schema, max_files_per_trigger)),
                       table, checkpoint, wait)


def _keep_touched(result: DataFrame, table: str, checkpoint: str, wait: bool, transform=lambda batch: batch):
    """Write only the keys that a batch touches; ``read_newest_rows`` puts the table together."""
    query = (result.writeStream.outputMode("update").foreachBatch(batch_writer(table, transform))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return run(query) if wait else query


def current_profiles_stream(spark: SparkSession, path: str, schema: StructType, table: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, wait: bool = True):
    """Keep the last delivered state of every record in ``table``; ``read_current_profiles`` reads it.

    Each batch writes the records it touches, however large the table is.
    State is the last delivery of each record, without a watermark, so a
    redelivery counts however late it comes.
    """
    return _keep_touched(latest_states(read_table_stream(spark, path, schema, max_files_per_trigger)),
                         table, checkpoint, wait)


def read_current_profiles(spark: SparkSession, table: str, arrival_column: str = "arrived_at") -> DataFrame:
    """``current_profiles`` of all arrivals that ``current_profiles_stream`` has read so far."""
    return clean_profiles(read_newest_rows(spark, table, KEY), passthrough=(arrival_column,))


def profile_changes_stream(spark: SparkSession, path: str, schema: StructType, table: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, wait: bool = True):
    """Write ``profile_changes`` of the records that each batch touches; ``read_newest_rows`` reads all.

    State is the distinct deliveries of each record, of which there are few.  A
    late delivery may alter what its successors changed, so a touched record's
    changes are written together and take the place of its earlier ones.
    """
    return _keep_touched(deliveries(read_table_stream(spark, path, schema, max_files_per_trigger)),
                         table, checkpoint, wait, profile_changes)


def posts_stream(spark: SparkSession, path: str, schema: StructType, table: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, wait: bool = True):
    """Keep every record's post, as last delivered, in ``table``; ``read_newest_rows`` reads it.

    Each batch splits the texts of the records it touches into words and writes
    those records only.  Reports such as ``posting_bursts`` and
    ``trending_words`` can be drawn from the table at any time, so a late row
    corrects them without any window ever closing.
    """
    arrivals = read_table_stream(spark, path, schema, max_files_per_trigger)
    state = F.struct("arrived_at", "handle", "tweet_created", "text")
    last = arrivals.groupBy(KEY).agg(F.max(state).alias("state")).select(KEY, "state.*")
    return _keep_touched(last, table, checkpoint, wait, read_posts)


class ArrivalScorer:
    """A fitted feature pipeline and a tree or forest, saved once and reloaded on restart."""

    def __init__(self, features: PipelineModel, tree: Model, labels: list[str]):
        self.features, self.tree, self.labels = features, tree, labels

    def save(self, path: str) -> None:
        """Save under ``path``, which must not exist yet; it appears once all parts are written."""
        part = f"{path}-{uuid.uuid4().hex}"
        self.features.write().save(f"{part}/features")
        PipelineModel([self.tree]).write().save(f"{part}/tree")
        move(SparkSession.active(), part, path)

    @classmethod
    def load(cls, path: str) -> "ArrivalScorer":
        features = PipelineModel.load(f"{path}/features")
        tree = PipelineModel.load(f"{path}/tree").stages[0]
        labels = list(features.stages[0].labels)
        return cls(features, tree, labels)

    @classmethod
    def saved(cls, spark: SparkSession, path: str, fit: Callable[[], "ArrivalScorer"]) -> "ArrivalScorer":
        """The scorer saved at ``path``; if there is none, ``fit`` makes one, which is saved first."""
        if not exists(spark, path):
            fit().save(path)
        return cls.load(path)

    def score(self, arrivals: DataFrame, arrival_column: str = "arrived_at") -> DataFrame:
        cleaned = clean_arrivals(arrivals, arrival_column)
        return predict(self.tree, self.features.transform(cleaned), self.labels,
                       (KEY, arrival_column))

    def classify_unlabelled(self, records: DataFrame) -> DataFrame:
        """``unit_id, gender, predicted_label, confidence`` of each record without an accepted label.

        Records must pass all other cleaning rules; copies give one row.
        ``gender`` is the text as it stands, ``confidence`` the probability of
        the predicted class.
        """
        unlabelled = (records.where(F.col(LABEL).isNull() | ~F.col(LABEL).isin(*CLASSES))
                      .withColumns({"given": F.col(LABEL), LABEL: F.coalesce(LABEL, F.lit(""))}))
        cleaned = clean_profiles(unlabelled, classes=None, passthrough=("given",)).dropDuplicates([KEY])
        return score(self.tree, self.features.transform(cleaned), self.labels, (KEY, "given")).select(
            KEY, F.col("given").alias(LABEL), "predicted_label", F.array_max("probability").alias("confidence"))

    def classify_accounts(self, records: DataFrame, account: str = "handle") -> DataFrame:
        """One class per account from all its records, labelled or not.

        Returns ``handle, records, predicted_label, confidence, agreement``: the
        class with the largest mean probability, that mean, and the share of
        records that point to this class on their own.  Ties go to the first class
        of the dictionary; means are compared to twelve digits, as sums depend on
        the order of rows.  Records must pass all cleaning rules but the one
        for labels; copies count once, and records without an account are left out.
        """
        known = records.where(F.col(account).isNotNull()).withColumn(LABEL, F.lit(""))
        cleaned = clean_profiles(known, classes=None, passthrough=(account,)).dropDuplicates([KEY])
        scored = score(self.tree, self.features.transform(cleaned), self.labels, (account,))
        places = range(len(self.labels))
        first_largest = lambda values: F.array_position(values, F.array_max(values)) - 1
        own = first_largest(F.slice("probability", 1, len(self.labels)))
        means = [F.round(F.avg(F.col("probability")[i]), 12) for i in places]
        votes = [F.count_if(F.col("own") == i) for i in places]
        best = F.col("best").cast("int")
        return (scored.withColumn("own", own).groupBy(account)
                .agg(F.count(F.lit(1)).alias("records"), F.array(*means).alias("means"), F.array(*votes).alias("votes"))
                .withColumn("best", first_largest(F.col("means")))
                .select(account, "records", decode_column("best", self.labels).alias("predicted_label"),
                        F.col("means")[best].alias("confidence"), (F.col("votes")[best] / F.col("records")).alias("agreement")))


def score_arrivals_stream(spark: SparkSession, scorer: ArrivalScorer, path: str,
                          schema: StructType, table: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          wait: bool = True):
    """Append ``unit_id, arrived_at, prediction, predicted_label`` of each arrival."""
    stream = scorer.score(read_table_stream(spark, path, schema, max_files_per_trigger))
    query = (stream.writeStream.format("parquet").option("path", table)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    return run(query) if wait else query
