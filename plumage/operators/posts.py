"""When accounts post, and which words spread among them.

The input is a table of posts: ``unit_id, handle, posted_at, words``, each
record once.  Rows without handle or time play no part.  An account may hold
any share of all posts, so counts start with a partial aggregate.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumage.functions.dates import parse_timestamp
from plumage.operators import text as tx
from plumage.schema import KEY


def read_posts(records: DataFrame) -> DataFrame:
    """``unit_id, handle, posted_at, words`` of raw records; ``words`` are distinct, and null where the text is."""
    rows = records.select(KEY, "handle", parse_timestamp("tweet_created").alias("posted_at"),
                          F.col("text").isNull().alias("_silent"), F.coalesce("text", F.lit("")).alias("text"))
    split = PipelineModel(stages=[tx.lower_case("text"), tx.tokenizer("text"), tx.stop_words_remover("text")]).transform(rows)
    words = F.array_remove(F.array_distinct(tx.TextColumns("text").words), "")
    return split.select(KEY, "handle", "posted_at", F.when(~F.col("_silent"), words).alias("words"))


def posting_bursts(posts: DataFrame, hours: int = 6) -> DataFrame:
    """``handle, started_at, ended_at, posts`` of each stretch of posts at most ``hours`` apart.

    Post times are whole minutes, so once the posts of a minute are counted, the
    busiest account has half a million rows a year to put in order.
    """
    minutes = (posts.where("handle is not null and posted_at is not null")
               .groupBy("handle", "posted_at").agg(F.count(F.lit(1)).alias("posts")))
    order = Window.partitionBy("handle").orderBy("posted_at")
    gap = F.unix_micros("posted_at") - F.unix_micros(F.lag("posted_at").over(order))
    starts = minutes.withColumn("starts", F.coalesce(gap > hours * 3_600_000_000, F.lit(True)).cast("int"))
    return (starts.withColumn("burst", F.sum("starts").over(order)).groupBy("handle", "burst")
            .agg(F.min("posted_at").alias("started_at"), F.max("posted_at").alias("ended_at"), F.sum("posts").alias("posts"))
            .drop("burst"))


def trending_words(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Per week, the ``limit`` words whose share of accounts rose most since the week before.

    A week starts on Monday 00:00 UTC.  ``rise`` is how many more accounts use
    the word than the share of the week before would give; weeks that follow
    one without posts have no rows.  Ties go by word.
    """
    day = F.floor(F.unix_micros("posted_at") / 86_400_000_000)
    monday = day - F.pmod(day + 3, F.lit(7))  # day 0 was a Thursday
    used = (posts.where("handle is not null and posted_at is not null and words is not null")
            .select(monday.alias("monday"), "handle", "words"))

    def with_week_before(counts: DataFrame, now: str, before: str, *by: str) -> DataFrame:
        """Each count once for its own week and once for the next, summed up."""
        zero = F.lit(0).cast("bigint")
        both = F.array(F.struct(F.col("monday"), F.col("n").alias(now), zero.alias(before)),
                       F.struct((F.col("monday") + 7).alias("monday"), zero.alias(now), F.col("n").alias(before)))
        return counts.select(*by, F.inline(both)).groupBy("monday", *by).agg(F.sum(now).alias(now), F.sum(before).alias(before))

    accounts = used.select("monday", "handle").distinct().groupBy("monday").agg(F.count(F.lit(1)).alias("n"))
    words = (used.select("monday", "handle", F.explode("words").alias("word")).distinct()
             .groupBy("monday", "word").agg(F.count(F.lit(1)).alias("n")))
    rise = F.col("accounts") * F.col("all_before") - F.col("all") * F.col("accounts_before")  # whole numbers keep ties exact
    risen = (with_week_before(words, "accounts", "accounts_before", "word")
             .join(with_week_before(accounts, "all", "all_before").where("all_before > 0"), "monday")
             .withColumn("_rise", rise).where("_rise > 0"))
    order = Window.partitionBy("monday").orderBy(F.desc("_rise"), "word")
    return (risen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
            .select(F.date_from_unix_date(F.col("monday").cast("int")).alias("week"), "rank", "word", "accounts",
                    "accounts_before", (F.col("_rise") / F.col("all_before")).alias("rise")))
