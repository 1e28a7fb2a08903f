"""Questions about accounts, each of which may hold any share of all records.

Labels are given per record, but an account has one true class and writes in
one style.  All counts start with a partial (map-side) aggregate per account,
so the records of a busy account are summed up in every task before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumage.functions.dates import parse_timestamp
from plumage.functions.values import to_double
from plumage.operators import evaluation as ev
from plumage.operators.split import TEST, TRAIN, test_rows
from plumage.schema import CLASSES, KEY, LABEL


def account_label_conflicts(df: DataFrame, account: str = "handle", label: str = LABEL,
                            classes: Sequence[str] = CLASSES) -> DataFrame:
    """Per account: labelled records, majority label, and records that disagree with it.

    Only records whose label is one of ``classes`` count; the majority label
    is the most frequent, the smallest on ties.
    """
    labelled = df.where(F.col(label).isin(*classes) & F.col(account).isNotNull())
    counts = labelled.groupBy(account, label).agg(F.count(F.lit(1)).alias("rows"))
    best = F.min(F.struct((-F.col("rows")).alias("neg"), F.col(label).alias("label")))
    per = counts.groupBy(account).agg(F.sum("rows").alias("records"), best.alias("_best"),
                                      F.count(F.lit(1)).alias("labels"))
    majority_rows = -F.col("_best.neg")
    return per.select(account, F.col("records").cast("bigint").alias("records"),
                      F.col("_best.label").alias("majority_label"),
                      majority_rows.cast("bigint").alias("majority_rows"),
                      (F.col("records") - majority_rows).cast("bigint").alias("conflicts"),
                      ((F.col("records") - majority_rows) / F.col("records")).alias("conflict_share"),
                      F.col("labels").cast("int").alias("labels"))


def split_leakage(df: DataFrame, account: str = "handle", split: str = "split") -> DataFrame:
    """``(account, train_rows, test_rows)`` of accounts with rows in both splits."""
    return (df.where(F.col(account).isNotNull()).groupBy(account)
            .agg(F.count_if(F.col(split) == TRAIN).alias("train_rows"),
                 F.count_if(F.col(split) == TEST).alias("test_rows"))
            .where("train_rows > 0 and test_rows > 0"))


def accuracy_by_familiarity(predictions: DataFrame, train: DataFrame, account: str = "handle") -> DataFrame:
    """Accuracy on test rows of accounts that occur in ``train`` (seen) and of others, per model.

    Rows without an account are unseen.  ``majority_share`` is what a constant
    guess would reach.
    """
    known = train.where(F.col(account).isNotNull()).select(F.col(account).alias("_known")).distinct()
    by = ("model", "seen")
    rows = (test_rows(predictions).join(known, F.col(account) == F.col("_known"), "left")
            .withColumn("seen", F.col("_known").isNotNull()))
    confusion = ev.confusion_counts(rows, by)
    return (ev.metrics_from_confusion(confusion, by)
            .join(ev.majority_baseline(confusion, by).select(*by, "majority_share"), list(by))
            .select(*by, "rows", "majority_share", "accuracy", "weighted_f1"))


def class_terms(df: DataFrame, words: dict[str, str], limit: int = 50, account: str = "handle",
                label: str = LABEL) -> DataFrame:
    """The ``limit`` words that most mark the accounts of each class, per text source.

    ``words`` names the column of word lists of each source.  A word's excess
    is how many more accounts of the class have it than its spread over all
    accounts would give.  Ties go by word.
    """
    known = df.where(F.col(account).isNotNull())
    sizes = known.select(account, label).distinct().groupBy(label).agg(F.count(F.lit(1)).alias("_class"))
    sizes = sizes.withColumn("_all", F.sum("_class").over(Window.partitionBy()))
    lists = F.array(*[F.struct(F.lit(s).alias("source"), F.array_distinct(c).alias("words"))
                      for s, c in words.items()])
    used = (known.select(account, label, F.inline(lists)).select(account, label, "source", F.explode("words").alias("word"))
            .where("word <> ''").distinct())
    counts = (used.groupBy("source", "word", label).agg(F.count(F.lit(1)).alias("class_accounts"))
              .withColumn("accounts", F.sum("class_accounts").over(Window.partitionBy("source", "word")))
              .join(sizes, label)
              # Whole numbers keep ties exact.
              .withColumn("_excess", F.col("class_accounts") * F.col("_all") - F.col("accounts") * F.col("_class"))
              .where("_excess > 0"))
    order = Window.partitionBy("source", label).orderBy(F.desc("_excess"), "word")
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
            .select("source", label, "rank", "word", "class_accounts", "accounts",
                    (F.col("_excess") / F.col("_all")).alias("excess")))


def lookalike_handles(records: DataFrame) -> DataFrame:
    """Pairs of handles that differ by one inserted, deleted or replaced character, the busier one first.

    Returns ``handle, lookalike, records, lookalike_records``; copies of a
    record count once, and of equally busy handles the smaller comes first.
    Each handle offers itself with every single character left out.  Two
    handles meet where they leave out the same place and agree in the rest, or
    where one equals what the other left over, so all that meet are lookalikes
    and no others are compared.
    """
    counted = (records.where("handle is not null").groupBy("handle").agg(F.count_distinct(KEY).alias("records")))
    place = F.explode(F.sequence(F.lit(1), F.length("handle")))
    rest = F.concat(F.substring("handle", F.lit(1), F.col("place") - 1), F.substring("handle", F.col("place") + 1, F.length("handle")))
    cut = counted.where(F.length("handle") > 0).select("*", place.alias("place")).withColumn("rest", rest)
    other = lambda df, *keys: df.select(F.col("handle").alias("lookalike"), F.col("records").alias("lookalike_records"), *keys)
    replaced = cut.join(other(cut, "place", "rest"), ["place", "rest"]).where("handle < lookalike")
    shorter = cut.select("handle", "records", "rest").distinct().join(
        other(counted, F.col("handle").alias("rest")), "rest")
    pair = ["handle", "lookalike", "records", "lookalike_records"]
    found = replaced.select(*pair).unionByName(shorter.select(*pair))
    first = (F.col("records") > F.col("lookalike_records")) | (
        (F.col("records") == F.col("lookalike_records")) & (F.col("handle") < F.col("lookalike")))
    return found.select(*[F.when(first, F.col(a)).otherwise(F.col(b)).alias(a) for a, b in (
        ("handle", "lookalike"), ("lookalike", "handle"), ("records", "lookalike_records"), ("lookalike_records", "records"))])


def profile_at_post_time(records: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Each post with what the arrivals had shown of its account before it.

    A post takes the arrival of its handle with the latest ``arrived_at``
    strictly before its own time (of several, the largest ``unit_id``), so
    nothing from the future enters its features.  Posts without handle, time or
    such an arrival have null in its place; copies of a post count once.

    Posts and arrivals stand in one order of time, cut into days.  Inside a day
    the last arrival before each post is found in one pass; what a day starts
    with comes from a small table of days.  So an account that holds a third of
    all rows is spread over as many tasks as it has days.
    """
    state = F.struct(F.col("arrived_at").alias("known_at"), F.col(KEY).alias("known_unit_id"), "description", "user_timezone",
                     to_double("fav_number").alias("fav_number"), to_double("tweet_count").alias("tweet_count"))
    posts = (records.dropDuplicates([KEY])
             .select(KEY, "handle", parse_timestamp("tweet_created").alias("posted_at")))
    dated = posts.where("handle is not null and posted_at is not null").select(
        "handle", F.col("posted_at").alias("at"), F.lit(0).alias("arrival"), F.col(KEY).alias("id"), F.lit(None).alias("state"))
    shown = arrivals.where("handle is not null").select(
        "handle", F.col("arrived_at").alias("at"), F.lit(1).alias("arrival"), F.col(KEY).alias("id"), state.alias("state"))
    events = dated.unionByName(shown).withColumn("day", F.floor(F.unix_micros("at") / 86_400_000_000))
    # At the same instant posts come first, so that only earlier arrivals count.
    inside = Window.partitionBy("handle", "day").orderBy("at", "arrival", "id")
    days = Window.partitionBy("handle").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = (events.groupBy("handle", "day")
               .agg(F.max_by("state", F.when(F.col("arrival") == 1, F.struct("at", "id"))).alias("closing"))
               .select("handle", "day", F.last("closing", ignorenulls=True).over(days).alias("opening")))
    known = (events.withColumn("known", F.last("state", ignorenulls=True).over(inside)).where("arrival = 0")
             .join(opening, ["handle", "day"]).select(F.col("id").alias(KEY), F.coalesce("known", "opening").alias("known")))
    return posts.join(known, KEY, "left").select(KEY, "handle", "posted_at", "known.*")
