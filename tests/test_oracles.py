"""Catalogue queries against their DuckDB restatements, on clean and odd tables."""

import os

import pytest

from plumage.plans import catalog
from plumage.plans.oracles import ORACLES
from tests.conftest import data_dir
from tests.frames import assert_same

QUERIES = {
    "parse_timestamp": catalog.parse_timestamp,
    "parse_timestamp_compat": catalog.parse_timestamp_compat,
    "epoch_millis": catalog.epoch_millis,
    "hour_of_day": catalog.hour_of_day,
    "month_index": catalog.month_index,
    "day_of_week": catalog.day_of_week,
    "day_of_year": catalog.day_of_year,
    "calendar_features": catalog.calendar_features,
    "calendar_features_compat": catalog.calendar_features_compat,
    "hex_to_int": catalog.hex_to_int_values,
    "fill_missing": catalog.fill_missing_levels,
    "cast_numeric": catalog.cast_numeric,
    "keep_labels": catalog.keep_labels,
    "project_columns": catalog.project_columns,
    "derive_columns": catalog.derive_columns,
    "sql_functions": catalog.sql_functions,
    "drop_incomplete": catalog.drop_incomplete,
    "clean_profiles": catalog.clean_profiles,
    "clean_profiles_compat": catalog.clean_profiles_compat,
    "preview": catalog.preview,
    "hash_split": catalog.hash_split_rows,
    "label_dictionary": catalog.label_dictionary,
    "timezone_dictionary": catalog.timezone_dictionary,
    "category_bins_check": catalog.category_bins_check,
    "index_label": catalog.index_label,
    "index_category": catalog.index_category,
    "decode_label": catalog.decode_label,
    "confusion_counts": catalog.confusion_counts,
    "confusion_counts_by_model": catalog.confusion_counts_by_model,
    "model_report": catalog.model_report,
    "weighted_f1": catalog.weighted_f1,
    "weighted_precision": catalog.weighted_precision,
    "weighted_recall": catalog.weighted_recall,
    "accuracy": catalog.accuracy,
    "per_class_metrics": catalog.per_class_metrics,
    "overfit_gap": catalog.overfit_gap,
    "majority_baseline": catalog.majority_baseline,
    "field_count": catalog.field_count,
    "repair_records": catalog.repair_records,
    "repair_records_compat": catalog.repair_records_compat,
    "repair_rejects": catalog.repair_rejects,
    "stream_confusion_counts": catalog.stream_confusion_counts,
    "stream_model_report": catalog.stream_model_report,
    "tokenize": catalog.tokenize,
    "account_label_conflicts": catalog.account_label_conflicts,
    "dedupe_copies": catalog.dedupe_copies,
    "account_split_leakage": catalog.account_split_leakage,
    "arrival_lateness": catalog.arrival_lateness,
    "log_loss": catalog.log_loss,
    "lookalike_handles": catalog.lookalike_handles,
    "probability_calibration": catalog.probability_calibration,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, name, folder):
    sf_dir = os.path.join(data_dir(), folder)
    assert_same(QUERIES[name](spark, sf_dir), sf_dir, ORACLES[name])
