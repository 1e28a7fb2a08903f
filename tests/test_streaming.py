"""Streams fed in several steps with restarts end equal to the batch results."""

import os

from pyspark.sql import functions as F

from plumage.operators import evaluation as ev
from plumage.operators.cleaning import clean_profiles
from plumage.plans import catalog, jobs
from plumage.session import run_folder
from plumage.sources.repair import repair_records
from plumage.sources.scan import read_lines
from plumage.streaming import arrivals as sa
from plumage.streaming import files as sf
from plumage.streaming import metrics as sm
from plumage.streaming.common import read_latest, read_newest_rows


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _drip(df, folder, parts, order):
    """Write ``df`` as ``parts`` Parquet files, one at a time; yield after each."""
    ranked = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(*order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"part-{i:03d}"))
        yield i


def test_clean_arrivals_across_restarts(spark, sf001, scratch):
    arrivals = spark.read.parquet(f"{sf001}/profile_arrivals.parquet")
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    for _ in _drip(arrivals, src, 3, ["arrived_at", "unit_id"]):
        sa.clean_arrivals_stream(spark, src, arrivals.schema, out, ckpt)
    got = spark.read.parquet(out)
    _same(got, clean_profiles(arrivals, passthrough=("arrived_at",)))


def test_confusion_and_report_across_restarts(spark, sf001, scratch):
    preds = spark.read.parquet(f"{sf001}/predictions.parquet")
    src = os.path.join(scratch, "src")
    for _ in _drip(preds, src, 4, ["pred_id"]):
        sm.confusion_counts_stream(spark, src, preds.schema, os.path.join(scratch, "cc"),
                                   os.path.join(scratch, "cc_ckpt"), max_files_per_trigger=1)
        sm.model_report_stream(spark, src, preds.schema, os.path.join(scratch, "mr"),
                               os.path.join(scratch, "mr_ckpt"))
    _same(read_latest(spark, os.path.join(scratch, "cc")), ev.confusion_counts(preds))
    report = read_latest(spark, os.path.join(scratch, "mr"))
    want = ev.model_report(preds)
    cols = ["model", "split", "rows"]
    _same(report.select(*cols), want.select(*cols))
    joined = report.join(want, ["model", "split"]).where(
        F.abs(report.weighted_f1 - want.weighted_f1) > 1e-12)
    assert joined.count() == 0


def _export_files(spark, sf_dir, folder):
    lines = spark.read.parquet(f"{sf_dir}/export_lines.parquet").orderBy("file", "line_no").collect()
    names = []
    for r in lines:
        path = os.path.join(folder, r.file)
        if r.file not in names:
            names.append(r.file)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            open(path, "w").close()
        with open(path, "a", newline="") as fh:
            fh.write(r.line + "\n")
    return names


def test_export_file_streams(spark, sf001, scratch):
    staged, watched = os.path.join(scratch, "staged"), os.path.join(scratch, "watched")
    names = _export_files(spark, sf001, staged)
    for n in names:
        os.makedirs(os.path.dirname(os.path.join(watched, n)), exist_ok=True)
        os.link(os.path.join(staged, n), os.path.join(watched, n))
        sf.repair_export_stream(spark, watched, os.path.join(scratch, "rep"),
                                os.path.join(scratch, "rep_ckpt"))
    sf.clean_export_stream(spark, watched, os.path.join(scratch, "cln"),
                           os.path.join(scratch, "cln_ckpt"))
    sf.repair_export_stream(spark, watched, os.path.join(scratch, "rep"),
                            os.path.join(scratch, "rep_ckpt"))
    got = spark.read.parquet(os.path.join(scratch, "rep")).drop("batch_id")
    _same(got, repair_records(read_lines(spark, staged)))
    from plumage.plans.export import clean_parsed, parse_export
    cleaned = spark.read.parquet(os.path.join(scratch, "cln")).drop("batch_id")
    _same(cleaned, clean_parsed(parse_export(spark, staged)))


def test_scoring_stream_uses_saved_model(spark, sf0001, scratch):
    work = run_folder(spark, "score_stream_test")
    mi, tree = jobs.fit_tree(catalog.cleaned(spark, sf0001), work)
    sa.ArrivalScorer(mi.fitted.model, tree, mi.fitted.labels).save(f"{work}/model")
    arrivals = spark.read.parquet(f"{sf0001}/profile_arrivals.parquet")
    src = os.path.join(scratch, "src")
    for _ in _drip(arrivals, src, 2, ["arrived_at", "unit_id"]):
        scorer = sa.ArrivalScorer.load(f"{work}/model")
        sa.score_arrivals_stream(spark, scorer, src, arrivals.schema, os.path.join(scratch, "out"),
                                 os.path.join(scratch, "ckpt"))
    got = spark.read.parquet(os.path.join(scratch, "out"))
    want = sa.ArrivalScorer.load(f"{work}/model").score(arrivals)
    _same(got, want)


def test_late_file_with_old_timestamp_is_read(spark, sf0001, scratch):
    arrivals = spark.read.parquet(f"{sf0001}/profile_arrivals.parquet")
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    for part in _drip(arrivals, src, 2, ["arrived_at", "unit_id"]):
        if part == 2:
            late = os.path.join(src, "part-002")
            for name in os.listdir(late):
                os.utime(os.path.join(late, name), (0, 0))
        sa.clean_arrivals_stream(spark, src, arrivals.schema, out, ckpt)
    _same(spark.read.parquet(out), clean_profiles(arrivals, passthrough=("arrived_at",)))


def test_table_streams_read_folders_of_files(spark, sf0001, scratch):
    for name in ("profile_arrivals", "predictions"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    _same(catalog.stream_clean_arrivals(spark, scratch), catalog.stream_clean_arrivals(spark, sf0001))
    _same(catalog.stream_confusion_counts(spark, scratch), catalog.confusion_counts_by_model(spark, sf0001))


def test_current_profiles_keep_the_last_delivery(spark, sf001, scratch):
    arrivals = spark.read.parquet(f"{sf001}/profile_arrivals.parquet")
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    for _ in _drip(arrivals, src, 3, [F.desc("arrived_at"), "unit_id"]):  # older deliveries come later
        sa.current_profiles_stream(spark, src, arrivals.schema, out, ckpt)
    last = arrivals.groupBy("unit_id").agg(F.max("arrived_at").alias("arrived_at"))
    want = clean_profiles(arrivals.join(last, ["unit_id", "arrived_at"]), passthrough=("arrived_at",)).distinct()
    assert want.count() < arrivals.select("unit_id").distinct().count()
    _same(sa.read_current_profiles(spark, out), want)


def test_a_small_batch_writes_only_the_profiles_it_touches(spark, sf001, scratch):
    arrivals = spark.read.parquet(f"{sf001}/profile_arrivals.parquet")
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    arrivals.write.parquet(f"{src}/part-1")
    sa.current_profiles_stream(spark, src, arrivals.schema, out, ckpt)
    arrivals.orderBy("unit_id").limit(3).write.parquet(f"{src}/part-2")
    sa.current_profiles_stream(spark, src, arrivals.schema, out, ckpt)
    sizes = [r["count"] for r in spark.read.parquet(out).groupBy("batch_id").count().orderBy("batch_id").collect()]
    assert sizes[0] > 300 and sizes[-1] <= 3
    _same(sa.read_current_profiles(spark, out), sa.current_profiles(arrivals))


def test_profile_changes_do_not_depend_on_the_order_of_reading(spark, sf001, scratch):
    arrivals = spark.read.parquet(f"{sf001}/profile_arrivals.parquet")
    # Made-up later deliveries: every seventh record comes again with a new text, then without one.
    again = arrivals.where("unit_id % 7 = 0")
    later = lambda hours, text: again.withColumns(
        {"arrived_at": F.col("arrived_at") + F.expr(f"interval {hours} hours"), "text": text})
    arrivals = arrivals.unionByName(later(900, F.lit("new"))).unionByName(later(1800, F.lit(None).cast("string")))
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    for _ in _drip(arrivals, src, 3, [F.desc("arrived_at"), "unit_id"]):
        sa.profile_changes_stream(spark, src, arrivals.schema, out, ckpt)
    got = read_newest_rows(spark, out, "unit_id")

    clean = {(r.unit_id, r.arrived_at): r for r in clean_profiles(arrivals, passthrough=("arrived_at",)).collect()}
    want, state = set(), {}
    for key in sorted({(r.unit_id, r.arrived_at) for r in arrivals.select("unit_id", "arrived_at").collect()}):
        new = clean.get(key) and tuple(clean[key])[1:-1]
        old = state.get(key[0])
        if new != old:
            want.add((*key, "added" if old is None else "removed" if new is None else "changed", *(new or (None,) * 20)))
        state[key[0]] = new
    assert {r[2] for r in want} == {"added", "changed", "removed"}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_unlabelled_profiles_get_a_class_from_the_saved_forest(spark, sf0001, scratch, monkeypatch):
    first = catalog.classify_unlabelled_profiles(spark, sf0001, scratch)
    rows = first.collect()
    monkeypatch.setattr(jobs, "fit_models", None)  # a second fit would fail
    _same(catalog.classify_unlabelled_profiles(spark, sf0001, scratch), first)
    records = spark.read.parquet(f"{sf0001}/profile_records.parquet")
    open_records = records.where("coalesce(gender, '') not in ('male', 'female', 'brand')")
    want = clean_profiles(open_records.withColumn("gender", F.lit("male"))).select("unit_id").distinct()
    assert sorted(r.unit_id for r in rows) == sorted(r.unit_id for r in want.collect()) != []
    assert all(r.predicted_label in ("male", "female", "brand") and 1 / 3 <= r.confidence <= 1 for r in rows)
    assert all(r.gender not in ("male", "female", "brand") for r in rows)


def test_scoring_goes_on_with_the_saved_model(spark, sf0001, scratch, monkeypatch):
    first = catalog.stream_score_arrivals(spark, sf0001, scratch).collect()
    monkeypatch.setattr(jobs, "fit_tree", None)  # a second fit would fail
    assert sorted(catalog.stream_score_arrivals(spark, sf0001, scratch).collect()) == sorted(first)
