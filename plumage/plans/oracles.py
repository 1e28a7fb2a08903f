"""DuckDB statements that state what named queries of the catalogue return.

They are independent restatements of the rules in plain SQL over the same
tables (registered as views under their names), used by the test suite to
check the Spark plans.  Queries whose results cannot be stated in SQL - model
training, hashing, streams - have none.
"""

from __future__ import annotations

# Date texts of both date columns, one row per distinct value, null included.
_DATE_TEXTS = """
texts AS (
  SELECT DISTINCT raw FROM (
    SELECT created AS raw FROM profile_records
    UNION ALL SELECT tweet_created FROM profile_records))"""

_DATE_FIELDS = r"""regexp_extract(raw, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2}) ([0-9]{1,2}):([0-9]{1,2})%s', ['a', 'b', 'y', 'h', 'e'])"""

_YEAR = ("CASE WHEN length(p.y) = 2 THEN 1900 + TRY_CAST(p.y AS INT) + "
         "CASE WHEN 1900 + TRY_CAST(p.y AS INT) < 1940 THEN 100 ELSE 0 END ELSE TRY_CAST(p.y AS INT) END")

# raw -> ts (strict reading); needs a CTE "texts(raw)".
_STRICT = f"""
parts AS (SELECT raw, {_DATE_FIELDS % '$'} AS p FROM texts),
nums AS (
  SELECT raw, CASE WHEN p.a <> '' THEN {{'m': TRY_CAST(p.a AS INT), 'd': TRY_CAST(p.b AS INT),
         'y': {_YEAR}, 'h': TRY_CAST(p.h AS INT), 'mi': TRY_CAST(p.e AS INT)}} END AS n
  FROM parts),
parsed AS (
  SELECT raw, CASE WHEN n.m BETWEEN 1 AND 12 AND n.y >= 1 AND n.h BETWEEN 0 AND 23
                        AND n.mi BETWEEN 0 AND 59 AND n.d >= 1 THEN
           CASE WHEN n.d <= day(last_day(make_date(n.y, n.m, 1)))
                THEN make_timestamp(n.y, n.m, n.d, n.h, n.mi, 0) END END AS ts
  FROM nums)"""

# raw -> ts (lenient reading); needs a CTE "texts(raw)".
_COMPAT = f"""
parts AS (SELECT raw, {_DATE_FIELDS % '([^0-9]|$)'} AS p FROM texts),
nums AS (
  SELECT raw, CASE WHEN p.a <> '' THEN {{'a': TRY_CAST(p.a AS INT), 'b': TRY_CAST(p.b AS INT),
         'y': {_YEAR}, 'h': TRY_CAST(p.h AS INT), 'e': TRY_CAST(p.e AS INT)}} END AS n
  FROM parts),
parsed AS (
  SELECT raw, CASE WHEN n.y >= 1 THEN
           ((make_timestamp(n.y, 1, 1, 0, 0, 0) + to_months(n.e - 1)) + to_days(n.b - 1))
           + to_minutes(n.h * 60 + n.a) END AS ts
  FROM nums)"""


def _calendar_select(ts: str, prefix: str = "") -> str:
    return (f"coalesce(epoch_ms({ts}), 0) AS {prefix}epoch, "
            f"coalesce(hour({ts}), 0)::INT AS {prefix}hour_of_day, "
            f"coalesce(month({ts}) - 1, 0)::INT AS {prefix}month_of_year, "
            f"coalesce(dayofweek({ts}) + 1, 0)::INT AS {prefix}day_of_week, "
            f"coalesce(dayofyear({ts}), 0)::INT AS {prefix}day_of_year")


def _date_part(name: str) -> str:
    expr = {"epoch": "coalesce(epoch_ms(ts), 0)",
            "hour_of_day": "coalesce(hour(ts), 0)::INT",
            "month_of_year": "coalesce(month(ts) - 1, 0)::INT",
            "day_of_week": "coalesce(dayofweek(ts) + 1, 0)::INT",
            "day_of_year": "coalesce(dayofyear(ts), 0)::INT"}[name]
    return f"WITH {_DATE_TEXTS},{_STRICT}\nSELECT raw, {expr} AS {name} FROM parsed"


PARSE_TIMESTAMP_SQL = f"WITH {_DATE_TEXTS},{_STRICT}\nSELECT raw, ts FROM parsed"
PARSE_TIMESTAMP_COMPAT_SQL = f"WITH {_DATE_TEXTS},{_COMPAT}\nSELECT raw, ts FROM parsed"
EPOCH_MILLIS_SQL = _date_part("epoch")
HOUR_OF_DAY_SQL = _date_part("hour_of_day")
MONTH_INDEX_SQL = _date_part("month_of_year")
DAY_OF_WEEK_SQL = _date_part("day_of_week")
DAY_OF_YEAR_SQL = _date_part("day_of_year")

# Colour text -> signed 32-bit value or 0.
_HEX = r"""(CASE WHEN regexp_full_match({c}, '[+-]?[0-9a-fA-F]+')
       AND length(ltrim(regexp_replace({c}, '^[+-]', ''), '0')) <= 8 THEN
         (SELECT CASE WHEN v BETWEEN -2147483648 AND 2147483647 THEN v::INT ELSE 0 END FROM (
            SELECT (CASE WHEN starts_with({c}, '-') THEN -1 ELSE 1 END)
                   * TRY_CAST('0x' || coalesce(nullif(ltrim(regexp_replace({c}, '^[+-]', ''), '0'), ''), '0')
                          AS BIGINT) AS v))
       ELSE 0 END)"""

# Text -> double as a tolerant cast (Java decimal syntax, NaN, infinities) or null.
_DOUBLE = r"""(CASE
  WHEN regexp_full_match(regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                         '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?')
    THEN CAST(regexp_replace(regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                             '[dDfF]$', '') AS DOUBLE)
  WHEN regexp_full_match(lower(regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
                         '[+-]?(nan|inf|infinity)')
    THEN CASE WHEN lower({c}) LIKE '%nan%' THEN 'NaN'::DOUBLE
              WHEN trim({c}) LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END
  END)"""


def _hex(c: str) -> str:
    return _HEX.replace("{c}", c)


def _double(c: str) -> str:
    return _DOUBLE.replace("{c}", c)


HEX_TO_INT_SQL = f"""
WITH texts AS (SELECT DISTINCT raw FROM (
  SELECT link_color AS raw FROM profile_records UNION ALL SELECT sidebar_color FROM profile_records))
SELECT raw, {_hex('raw')} AS value FROM texts"""

FILL_MISSING_SQL = """
SELECT raw, coalesce(nullif(raw, ''), 'Empty') AS filled
FROM (SELECT DISTINCT user_timezone AS raw FROM profile_records)"""

CAST_NUMERIC_SQL = f"""
SELECT unit_id, {_double('fav_number')} AS fav_number, {_double('tweet_count')} AS tweet_count
FROM profile_records"""

KEEP_LABELS_SQL = """
SELECT unit_id, gender FROM profile_records WHERE gender IN ('male', 'female', 'brand')"""

PROJECT_COLUMNS_SQL = """
SELECT unit_id, gender, fav_number, link_color, sidebar_color, text, tweet_count, created,
       tweet_created, user_timezone, description
FROM profile_records"""


def _derived(compat: bool = False) -> str:
    """CTE "derived": every record with casts, fill, colours and calendar parts."""
    reading = _COMPAT if compat else _STRICT
    return f"""
WITH {_DATE_TEXTS},{reading},
derived AS (
  SELECT r.unit_id, r.gender, {_double('r.fav_number')} AS fav_number,
         {_hex('r.link_color')} AS link_color, {_hex('r.sidebar_color')} AS sidebar_color,
         r.text, {_double('r.tweet_count')} AS tweet_count, r.created, r.tweet_created,
         coalesce(nullif(r.user_timezone, ''), 'Empty') AS user_timezone, r.description,
         {_calendar_select('a.ts', 'account_created_')},
         {_calendar_select('t.ts', 'tweet_created_')}
  FROM profile_records r
  LEFT JOIN parsed a ON a.raw IS NOT DISTINCT FROM r.created
  LEFT JOIN parsed t ON t.raw IS NOT DISTINCT FROM r.tweet_created)"""


_CLEAN_COLUMNS = """unit_id, gender, fav_number, link_color, sidebar_color, text, tweet_count,
  created, tweet_created, user_timezone, description, account_created_epoch,
  account_created_hour_of_day, account_created_month_of_year, account_created_day_of_week,
  account_created_day_of_year, tweet_created_epoch, tweet_created_hour_of_day,
  tweet_created_month_of_year, tweet_created_day_of_week, tweet_created_day_of_year"""

_COMPLETE = """gender IS NOT NULL AND text IS NOT NULL AND description IS NOT NULL
  AND created IS NOT NULL AND tweet_created IS NOT NULL
  AND fav_number IS NOT NULL AND NOT isnan(fav_number)
  AND tweet_count IS NOT NULL AND NOT isnan(tweet_count)"""

_LABELLED = "gender IN ('male', 'female', 'brand')"


def _clean(compat: bool = False) -> str:
    """CTE "clean" after "derived"."""
    return f"""{_derived(compat)},
clean AS (SELECT {_CLEAN_COLUMNS} FROM derived WHERE {_LABELLED} AND {_COMPLETE})"""


_SPLIT = """CASE WHEN CAST('0x' || substr(md5('46:' || CAST(unit_id AS VARCHAR)), 1, 8) AS BIGINT)
  % 10000 < 7000 THEN 'train' ELSE 'test' END"""

CALENDAR_FEATURES_SQL = f"""{_derived()}
SELECT unit_id, {_CLEAN_COLUMNS.split('description, ')[1]} FROM derived"""
CALENDAR_FEATURES_COMPAT_SQL = f"""{_derived(True)}
SELECT unit_id, {_CLEAN_COLUMNS.split('description, ')[1]} FROM derived"""

DERIVE_COLUMNS_SQL = f"""{_derived()}
SELECT unit_id, user_timezone, link_color, sidebar_color,
       {_CLEAN_COLUMNS.split('description, ')[1]} FROM derived"""

DROP_INCOMPLETE_SQL = f"""{_derived()}
SELECT {_CLEAN_COLUMNS} FROM derived WHERE {_COMPLETE}"""

CLEAN_PROFILES_SQL = f"{_clean()}\nSELECT * FROM clean"
CLEAN_PROFILES_COMPAT_SQL = f"{_clean(True)}\nSELECT * FROM clean"
PREVIEW_SQL = f"{_clean()}\nSELECT * FROM clean ORDER BY unit_id LIMIT 10"

HASH_SPLIT_SQL = f"{_clean()}\nSELECT unit_id, {_SPLIT} AS split FROM clean"

LABEL_DICTIONARY_SQL = f"""{_clean()}
SELECT gender AS label, (row_number() OVER (ORDER BY count(*) DESC, gender) - 1)::INT AS index,
       count(*) AS rows
FROM clean GROUP BY gender"""

TIMEZONE_DICTIONARY_SQL = f"""{_clean()}
SELECT user_timezone AS level,
       (row_number() OVER (ORDER BY count(*) DESC, user_timezone) - 1)::INT AS index,
       count(*) AS rows
FROM clean WHERE {_SPLIT} = 'train' GROUP BY user_timezone"""

CATEGORY_BINS_CHECK_SQL = f"""{_clean()}
SELECT 'user_timezone' AS feature, count(DISTINCT user_timezone) AS levels,
       count(DISTINCT user_timezone) + 1 AS categories, least(160, count(*)) AS bins,
       count(DISTINCT user_timezone) + 1 <= least(160, count(*)) AS ok
FROM clean WHERE {_SPLIT} = 'train'"""

INDEX_LABEL_SQL = f"""{_clean()},
dict AS (SELECT gender, (row_number() OVER (ORDER BY count(*) DESC, gender) - 1) AS idx
         FROM clean GROUP BY gender)
SELECT c.unit_id, c.gender, CAST(d.idx AS DOUBLE) AS label
FROM clean c JOIN dict d USING (gender)"""

INDEX_CATEGORY_SQL = f"""{_clean()},
dict AS (SELECT user_timezone,
                (row_number() OVER (ORDER BY count(*) DESC, user_timezone) - 1) AS idx
         FROM clean WHERE {_SPLIT} = 'train' GROUP BY user_timezone)
SELECT c.unit_id, c.user_timezone,
       CAST(coalesce(d.idx, (SELECT count(*) FROM dict)) AS DOUBLE) AS ind_user_timezone
FROM clean c LEFT JOIN dict d USING (user_timezone)"""

DECODE_LABEL_SQL = """
SELECT pred_id, prediction, ['female', 'male', 'brand'][CAST(prediction AS INT) + 1] AS predicted_label
FROM predictions"""

_CONFUSION = """
conf AS (SELECT model, split, label, prediction, count(*) AS cnt
         FROM predictions GROUP BY ALL),
classes AS (
  SELECT model, split, c AS label, sum(n) AS support, sum(p) AS predicted, sum(tp) AS tp FROM (
    SELECT model, split, label AS c, cnt AS n, 0 AS p,
           CASE WHEN label = prediction THEN cnt ELSE 0 END AS tp FROM conf
    UNION ALL SELECT model, split, prediction, 0, cnt, 0 FROM conf) GROUP BY ALL),
metrics AS (
  SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS precision,
            CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall FROM classes),
scored AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
                 ELSE 0 END AS f1 FROM metrics),
report AS (
  SELECT model, split, sum(support)::BIGINT AS rows,
         sum(support * f1) / sum(support) AS weighted_f1,
         sum(support * precision) / sum(support) AS weighted_precision,
         sum(support * recall) / sum(support) AS weighted_recall,
         sum(tp) / sum(support) AS accuracy
  FROM scored GROUP BY model, split)"""

CONFUSION_COUNTS_SQL = """
SELECT model, label, prediction, ['female', 'male', 'brand'][CAST(prediction AS INT) + 1] AS predicted_label,
       count(*) AS count
FROM predictions WHERE split = 'test' GROUP BY model, label, prediction"""

CONFUSION_COUNTS_BY_MODEL_SQL = """
SELECT model, split, label, prediction, count(*) AS count FROM predictions GROUP BY ALL"""

MODEL_REPORT_SQL = f"WITH {_CONFUSION}\nSELECT * FROM report"
WEIGHTED_F1_SQL = f"WITH {_CONFUSION}\nSELECT model, split, weighted_f1 FROM report"
WEIGHTED_PRECISION_SQL = f"WITH {_CONFUSION}\nSELECT model, split, weighted_precision FROM report"
WEIGHTED_RECALL_SQL = f"WITH {_CONFUSION}\nSELECT model, split, weighted_recall FROM report"
ACCURACY_SQL = f"WITH {_CONFUSION}\nSELECT model, split, accuracy FROM report"

PER_CLASS_METRICS_SQL = f"""WITH {_CONFUSION}
SELECT model, split, label, support::BIGINT AS support, predicted::BIGINT AS predicted,
       tp::BIGINT AS true_positives, precision, recall, f1
FROM scored"""

OVERFIT_GAP_SQL = f"""WITH {_CONFUSION},
wide AS (
  SELECT model,
         max(weighted_f1) FILTER (WHERE split = 'train') AS train_weighted_f1,
         max(weighted_f1) FILTER (WHERE split = 'test') AS test_weighted_f1,
         max(accuracy) FILTER (WHERE split = 'train') AS train_accuracy,
         max(accuracy) FILTER (WHERE split = 'test') AS test_accuracy
  FROM report GROUP BY model)
SELECT model, train_weighted_f1, test_weighted_f1, train_weighted_f1 - test_weighted_f1 AS f1_gap,
       train_accuracy, test_accuracy, train_accuracy - test_accuracy AS accuracy_gap
FROM wide WHERE train_weighted_f1 IS NOT NULL AND test_weighted_f1 IS NOT NULL"""

MAJORITY_BASELINE_SQL = f"""WITH {_CONFUSION},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model, split ORDER BY support DESC, label) AS rk,
         sum(support) OVER (PARTITION BY model, split) AS n_rows,
         sum(tp) OVER (PARTITION BY model, split) AS n_tp
  FROM classes WHERE support > 0)
SELECT model, split, label AS majority_label, support / n_rows AS majority_share,
       n_tp / n_rows AS accuracy, n_tp / n_rows - support / n_rows AS lift
FROM ranked WHERE rk = 1"""

LINE_SCAN_SQL = "SELECT file, line_no, line FROM export_lines"

FIELD_COUNT_SQL = """
SELECT file, line_no,
       (1 + coalesce(list_sum(list_transform(string_split(line, '"'), lambda p, i:
           CASE WHEN (len(string_split(line, '"')) - i) % 2 = 0
                THEN length(p) - length(replace(p, ',', '')) ELSE 0 END)), 0))::INT AS fields
FROM export_lines"""

REPAIR_RECORDS_SQL = """
WITH l AS (
  SELECT file, line_no, line, length(line) - length(replace(line, '"', '')) AS q
  FROM export_lines WHERE line_no > 1),
p AS (
  SELECT *, coalesce(sum(q) OVER (PARTITION BY file ORDER BY line_no
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 = 0 AS start
  FROM l),
r AS (SELECT *, max(CASE WHEN start THEN line_no END) OVER (PARTITION BY file ORDER BY line_no
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_line FROM p)
SELECT file, first_line, string_agg(line, '<br>' ORDER BY line_no) AS record
FROM r GROUP BY file, first_line
HAVING NOT (count(*) = 1 AND max(line) = '')"""

# The field-count rule read line by line: one recursion step per line of every file.
_COMPAT_WALK = """
WITH RECURSIVE
l AS (
  SELECT file, line_no, line,
         coalesce(list_sum(list_transform(string_split(line, '"'), lambda p, i:
           CASE WHEN (len(string_split(line, '"')) - i) % 2 = 0
                THEN length(p) - length(replace(p, ',', '')) ELSE 0 END)), 0) AS ce,
         length(line) - length(replace(line, ',', '')) AS commas,
         (length(line) - length(replace(line, '"', ''))) % 2 = 1 AS qodd
  FROM export_lines),
walk AS (
  SELECT DISTINCT file, 0::BIGINT AS line_no, false AS has, NULL::BIGINT AS bfirst,
         NULL::BIGINT AS blast, NULL::VARCHAR AS btext, 0 AS g0, 0 AS g1,
         NULL::BIGINT AS out_first, NULL::VARCHAR AS out_record,
         NULL::BIGINT AS lost_first, NULL::BIGINT AS lost_last, NULL::VARCHAR AS lost_text
  FROM export_lines
  UNION ALL
  SELECT l.file, l.line_no,
         CASE WHEN 1 + l.ce >= 26 THEN false
              WHEN NOT w.has THEN true
              ELSE 1 + ng.g0 < 26 END,
         CASE WHEN 1 + l.ce >= 26 THEN NULL WHEN NOT w.has THEN l.line_no
              WHEN 1 + ng.g0 < 26 THEN w.bfirst END,
         CASE WHEN 1 + l.ce >= 26 THEN NULL WHEN NOT w.has THEN l.line_no
              WHEN 1 + ng.g0 < 26 THEN l.line_no END,
         CASE WHEN 1 + l.ce >= 26 THEN NULL WHEN NOT w.has THEN l.line
              WHEN 1 + ng.g0 < 26 THEN w.btext || '<br>' || l.line END,
         CASE WHEN 1 + l.ce >= 26 THEN 0 WHEN NOT w.has THEN l.ce
              WHEN 1 + ng.g0 < 26 THEN ng.g0 ELSE 0 END,
         CASE WHEN 1 + l.ce >= 26 THEN 0 WHEN NOT w.has THEN l.commas - l.ce
              WHEN 1 + ng.g0 < 26 THEN ng.g1 ELSE 0 END,
         CASE WHEN 1 + l.ce >= 26 THEN l.line_no
              WHEN w.has AND 1 + ng.g0 >= 26 THEN w.bfirst END,
         CASE WHEN 1 + l.ce >= 26 THEN l.line
              WHEN w.has AND 1 + ng.g0 >= 26 THEN w.btext || '<br>' || l.line END,
         CASE WHEN 1 + l.ce >= 26 AND w.has THEN w.bfirst END,
         CASE WHEN 1 + l.ce >= 26 AND w.has THEN w.blast END,
         CASE WHEN 1 + l.ce >= 26 AND w.has THEN w.btext END
  FROM walk w
  JOIN l ON l.file = w.file AND l.line_no = w.line_no + 1
  CROSS JOIN LATERAL (
    SELECT CASE WHEN l.qodd THEN w.g1 ELSE w.g0 END + l.ce AS g0,
           CASE WHEN l.qodd THEN w.g0 ELSE w.g1 END + (l.commas - l.ce) AS g1) ng)"""

REPAIR_RECORDS_COMPAT_SQL = _COMPAT_WALK + """
SELECT file, out_first AS first_line, out_record AS record FROM walk WHERE out_first IS NOT NULL"""

REPAIR_REJECTS_SQL = _COMPAT_WALK + """
SELECT file, lost_first AS first_line, lost_last AS last_line, lost_text AS fragment,
       'complete_line' AS reason
FROM walk WHERE lost_first IS NOT NULL
UNION ALL
SELECT file, bfirst, blast, btext, 'end_of_file'
FROM (SELECT *, row_number() OVER (PARTITION BY file ORDER BY line_no DESC) AS rk FROM walk)
WHERE rk = 1 AND has"""

TOKENIZE_SQL = f"""{_clean()},
sources AS (SELECT unit_id, 'text' AS source, text AS t FROM clean
            UNION ALL SELECT unit_id, 'description', description FROM clean)
SELECT unit_id, source,
       CASE WHEN t = '' THEN ['']
            WHEN regexp_replace(lower(t), '[ \\t\\n\\x0B\\f\\r]+$', '') = '' THEN []::VARCHAR[]
            ELSE regexp_split_to_array(regexp_replace(lower(t), '[ \\t\\n\\x0B\\f\\r]+$', ''),
                                       '[ \\t\\n\\x0B\\f\\r]') END AS tokens
FROM sources"""

ACCOUNT_LABEL_CONFLICTS_SQL = """
WITH counts AS (
  SELECT handle, gender, count(*) AS rows FROM profile_records
  WHERE gender IN ('male', 'female', 'brand') AND handle IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY handle ORDER BY rows DESC, gender) AS rk,
         sum(rows) OVER (PARTITION BY handle) AS records,
         count(*) OVER (PARTITION BY handle) AS labels
  FROM counts)
SELECT handle, records::BIGINT AS records, gender AS majority_label, rows AS majority_rows,
       (records - rows)::BIGINT AS conflicts, (records - rows) / records AS conflict_share,
       labels::INT AS labels
FROM ranked WHERE rk = 1"""

DEDUPE_COPIES_SQL = f"""{_clean()}
SELECT *, count(*) AS copies FROM clean GROUP BY ALL"""

ACCOUNT_SPLIT_LEAKAGE_SQL = f"""{_clean()},
accounts AS (SELECT DISTINCT unit_id, handle FROM profile_records WHERE handle IS NOT NULL)
SELECT handle, count(*) FILTER ({_SPLIT} = 'train') AS train_rows,
       count(*) FILTER ({_SPLIT} = 'test') AS test_rows
FROM clean JOIN accounts USING (unit_id) GROUP BY handle
HAVING train_rows > 0 AND test_rows > 0"""

ARRIVAL_LATENESS_SQL = f"""
WITH texts AS (SELECT DISTINCT tweet_created AS raw FROM profile_arrivals),{_STRICT},
delays AS (
  SELECT CAST(a.arrived_at AT TIME ZONE 'UTC' AS DATE) AS day, p.ts,
         epoch_us(a.arrived_at) - epoch_us(p.ts) AS delay
  FROM profile_arrivals a JOIN parsed p ON p.raw IS NOT DISTINCT FROM a.tweet_created)
SELECT day, count(*) AS arrivals, count(ts) AS dated,
       count(*) FILTER (delay > 172800000000) AS late, late / nullif(dated, 0) AS late_share
FROM delays GROUP BY day"""

LOG_LOSS_SQL = """
SELECT model, split, count(*) AS rows,
       avg(-ln(greatest(coalesce(probability[CAST(label AS INT) + 1], 0), 1e-15))) AS log_loss
FROM scored_probabilities GROUP BY model, split"""

PROBABILITY_CALIBRATION_SQL = """
WITH each AS (
  SELECT model, split, s.label AS truth, CAST(c.i AS DOUBLE) AS label,
         coalesce(probability[c.i + 1], 0) AS p
  FROM scored_probabilities s CROSS JOIN range(3) c(i))
SELECT model, split, label, CAST(least(floor(10 * p), 9) AS INT) AS bin, count(*) AS rows,
       avg(p) AS mean_probability, avg(CAST(truth = label AS INT)) AS observed_share
FROM each GROUP BY ALL"""

LOOKALIKE_HANDLES_SQL = """
WITH h AS (SELECT handle, count(DISTINCT unit_id) AS n FROM profile_records WHERE handle IS NOT NULL GROUP BY handle)
SELECT a.handle, b.handle AS lookalike, a.n AS records, b.n AS lookalike_records
FROM h a JOIN h b ON a.handle <> b.handle AND (a.n > b.n OR a.n = b.n AND a.handle < b.handle)
WHERE abs(length(a.handle) - length(b.handle)) <= 1 AND (
  EXISTS (SELECT 1 FROM range(1, length(a.handle) + 1) r(i) WHERE
            left(a.handle, i::INT - 1) = left(b.handle, i::INT - 1) AND (
              length(a.handle) = length(b.handle) AND substr(a.handle, i + 1) = substr(b.handle, i + 1)
              OR length(a.handle) > length(b.handle) AND substr(a.handle, i + 1) = substr(b.handle, i)))
  OR EXISTS (SELECT 1 FROM range(1, length(b.handle) + 1) r(i) WHERE length(b.handle) > length(a.handle)
            AND left(a.handle, i::INT - 1) = left(b.handle, i::INT - 1) AND substr(b.handle, i + 1) = substr(a.handle, i)))"""

PROFILE_AT_POST_TIME_SQL = f"""
WITH {_DATE_TEXTS},{_STRICT},
posts AS (SELECT DISTINCT unit_id, handle, ts AS posted_at FROM profile_records
          JOIN parsed ON tweet_created IS NOT DISTINCT FROM raw),
known AS (SELECT handle, arrived_at::TIMESTAMP AS known_at, max(unit_id) AS known_unit_id FROM profile_arrivals
          WHERE handle IS NOT NULL GROUP BY ALL),
states AS (SELECT DISTINCT k.*, a.description, a.user_timezone, {_double('a.fav_number')} AS fav_number,
                  {_double('a.tweet_count')} AS tweet_count
           FROM known k JOIN profile_arrivals a
             ON a.handle = k.handle AND a.arrived_at::TIMESTAMP = k.known_at AND a.unit_id = k.known_unit_id)
SELECT p.unit_id, p.handle, p.posted_at, s.known_at, s.known_unit_id, s.description, s.user_timezone, s.fav_number, s.tweet_count
FROM posts p ASOF LEFT JOIN states s ON p.handle = s.handle AND p.posted_at > s.known_at"""

ORACLES: dict[str, str] = {
    "lookalike_handles": LOOKALIKE_HANDLES_SQL,
    "profile_at_post_time": PROFILE_AT_POST_TIME_SQL,
    "dedupe_copies": DEDUPE_COPIES_SQL,
    "account_split_leakage": ACCOUNT_SPLIT_LEAKAGE_SQL,
    "arrival_lateness": ARRIVAL_LATENESS_SQL,
    "log_loss": LOG_LOSS_SQL,
    "probability_calibration": PROBABILITY_CALIBRATION_SQL,
    "parse_timestamp": PARSE_TIMESTAMP_SQL,
    "parse_timestamp_compat": PARSE_TIMESTAMP_COMPAT_SQL,
    "epoch_millis": EPOCH_MILLIS_SQL,
    "hour_of_day": HOUR_OF_DAY_SQL,
    "month_index": MONTH_INDEX_SQL,
    "day_of_week": DAY_OF_WEEK_SQL,
    "day_of_year": DAY_OF_YEAR_SQL,
    "calendar_features": CALENDAR_FEATURES_SQL,
    "calendar_features_compat": CALENDAR_FEATURES_COMPAT_SQL,
    "hex_to_int": HEX_TO_INT_SQL,
    "fill_missing": FILL_MISSING_SQL,
    "cast_numeric": CAST_NUMERIC_SQL,
    "keep_labels": KEEP_LABELS_SQL,
    "project_columns": PROJECT_COLUMNS_SQL,
    "derive_columns": DERIVE_COLUMNS_SQL,
    "sql_functions": DERIVE_COLUMNS_SQL,
    "drop_incomplete": DROP_INCOMPLETE_SQL,
    "clean_profiles": CLEAN_PROFILES_SQL,
    "clean_profiles_compat": CLEAN_PROFILES_COMPAT_SQL,
    "preview": PREVIEW_SQL,
    "hash_split": HASH_SPLIT_SQL,
    "label_dictionary": LABEL_DICTIONARY_SQL,
    "timezone_dictionary": TIMEZONE_DICTIONARY_SQL,
    "category_bins_check": CATEGORY_BINS_CHECK_SQL,
    "index_label": INDEX_LABEL_SQL,
    "index_category": INDEX_CATEGORY_SQL,
    "decode_label": DECODE_LABEL_SQL,
    "confusion_counts": CONFUSION_COUNTS_SQL,
    "confusion_counts_by_model": CONFUSION_COUNTS_BY_MODEL_SQL,
    "model_report": MODEL_REPORT_SQL,
    "weighted_f1": WEIGHTED_F1_SQL,
    "weighted_precision": WEIGHTED_PRECISION_SQL,
    "weighted_recall": WEIGHTED_RECALL_SQL,
    "accuracy": ACCURACY_SQL,
    "per_class_metrics": PER_CLASS_METRICS_SQL,
    "overfit_gap": OVERFIT_GAP_SQL,
    "majority_baseline": MAJORITY_BASELINE_SQL,
    "line_scan": LINE_SCAN_SQL,
    "field_count": FIELD_COUNT_SQL,
    "repair_records": REPAIR_RECORDS_SQL,
    "repair_records_compat": REPAIR_RECORDS_COMPAT_SQL,
    "repair_rejects": REPAIR_REJECTS_SQL,
    "stream_repair_export_files": REPAIR_RECORDS_SQL,
    "stream_confusion_counts": CONFUSION_COUNTS_BY_MODEL_SQL,
    "stream_model_report": MODEL_REPORT_SQL,
    "tokenize": TOKENIZE_SQL,
    "account_label_conflicts": ACCOUNT_LABEL_CONFLICTS_SQL,
}
