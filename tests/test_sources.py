"""Tests for ingesting delivered files and writing job outputs."""

from __future__ import annotations

import json
import os
import shutil
from pathlib import Path
from threading import Event
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lodgerank.operators.merge import upsert_deliveries, as_merge_target
from lodgerank.plans import (
    coverage,
    datasets,
    ingest,
    prices,
    quality,
    reports,
    scoring,
)
from lodgerank.plans.sql import load_statement
from lodgerank.schema import DELIVERED_LINES_SCHEMA, LABELLED_LOG_SCHEMA
from lodgerank.session import (
    run_concurrently,
    for_wide_rows,
    session_settings,
    create_small_df,
)
from lodgerank.sources import tables
from lodgerank.sources.deliveries import (
    parse_valid_rows,
    validate_lines,
    read_delivered_files,
    get_rejected_lines,
)
from lodgerank.sources.outputs import Outputs
from lodgerank.sources.scratch import materialize, scratch_scope, get_checkpoint_root
from tests.awkward_data import csv_line, write_table
from tests.support import (
    assert_same_table,
    read_csv_lines,
    expected_table,
    to_sorted_pandas,
    rows,
)

KEY_VALUES = {"srch_id": 1, "prop_id": 2, "date_time": "2025-01-01 00:00:00"}

# Synthetic malformed values that a lenient parser would accept.
INVALID_VALUES = {
    "position": ["+1", "1.0", "1 ", "1e2", "٣", "-", "2147483648", "null", "nan"],
    "site_id": ["9223372036854775808", "0x10"],
    "price_usd": [".5", "5.", "1d", "Infinity", "1e999", "1e", '"1"', "1\n"],
    "date_time": [
        "2025",
        "2025-1-1 0:0:0",
        "2025-01-01T00:00:00",
        "2025-01-01 24:00:00",
        "2025-04-31 00:00:00",
    ],
}
VALID_VALUES = {
    "position": {"-0": 0, "00000000000007": 7, "NaN": None},
    "price_usd": {"-1.5e-3": -0.0015, "7": 7.0},
}


def inspect_raw_lines(spark, raw_lines):
    records = [
        (line_no, "made-up.csv", line_no, False, None, text)
        for line_no, text in enumerate(raw_lines)
    ]
    return validate_lines(create_small_df(spark, records, DELIVERED_LINES_SCHEMA))


def test_parser_accepts_only_strictly_formatted_values(spark):
    invalid_cases = [
        (column, text) for column, texts in INVALID_VALUES.items() for text in texts
    ]
    rejected = to_sorted_pandas(
        get_rejected_lines(
            inspect_raw_lines(
                spark, [csv_line(KEY_VALUES | dict([case])) for case in invalid_cases]
            )
        ),
        "line_id",
    )
    assert list(zip(rejected.reason, rejected.bad_column)) == [
        ("bad_value", column) for column, _ in invalid_cases
    ]

    for column, values in VALID_VALUES.items():
        valid_df = parse_valid_rows(
            inspect_raw_lines(
                spark, [csv_line(KEY_VALUES | {column: text}) for text in values]
            )
        )
        assert [row[column] for row in valid_df.orderBy("line_id").collect()] == list(
            values.values()
        )


def test_delivered_lines_are_numbered_in_arrival_order(spark, tmp_path):
    for arrival_order, (name, text) in enumerate(
        {"b.csv": "first\r\n\nthird\n", "a.csv": "later"}.items()
    ):
        (tmp_path / name).write_bytes(text.encode())
        os.utime(tmp_path / name, (1e9 + arrival_order, 1e9 + arrival_order))
    lines_df = read_delivered_files(
        spark, str(tmp_path), labelled=True, after_line_id=10
    )
    assert lines_df.dtypes == create_small_df(spark, [], DELIVERED_LINES_SCHEMA).dtypes
    expected = [(11, 1, "first\r"), (12, 2, ""), (13, 3, "third"), (14, 1, "later")]
    assert rows(lines_df.select("line_id", "line_no", "raw_line")) == expected


def test_upsert_is_idempotent_and_order_independent(spark, awkward_dir):
    lines_df = tables.read_table(spark, awkward_dir, tables.DELIVERED_LINES).where(
        "NOT is_test"
    )
    updates_df = materialize(parse_valid_rows(validate_lines(lines_df)).drop("is_test"))
    target_df = as_merge_target(tables.read_labelled_log(spark, awkward_dir))
    for predicate in ("line_id >= 600", "line_id < 600", "true"):
        target_df = materialize(
            upsert_deliveries(target_df, updates_df.where(predicate))
        )
    assert_same_table(
        target_df,
        expected_table(load_statement("merge_delivered_impressions"), awkward_dir),
    )


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    output = Outputs.of(spark, "test", tmp_path)["numbers"]
    with pytest.raises(FileNotFoundError):
        output.read()
    output.write(spark.range(2))
    with pytest.raises(Exception, match="stopped by the test"):
        output.write(
            spark.range(9).where(
                F.assert_true(F.col("id") < 8, "stopped by the test").isNull()
            )
        )
    assert output.read().count() == 2
    output.write(spark.range(3))
    assert output.read().count() == 3


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    names_before = get_checkpoint_root(spark).names()
    with scratch_scope():
        run_concurrently(
            spark,
            lambda: materialize(spark.range(2)),
            lambda: materialize(spark.range(3)),
        )
        assert len(get_checkpoint_root(spark).names()) == len(names_before) + 2
    assert get_checkpoint_root(spark).names() == names_before
    assert outer_df.count() == 1
    assert get_checkpoint_root(spark).path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_for_wide_rows_restores_config_and_respects_user_override(spark):
    key = "spark.sql.codegen.maxFields"
    get_setting_in_job = for_wide_rows(lambda session: session.conf.get(key))
    assert (get_setting_in_job(spark), spark.conf.get(key, None)) == ("30", None)
    with session_settings(spark, {key: "77"}):
        assert get_setting_in_job(spark) == "77"


def test_for_wide_rows_keeps_config_until_last_concurrent_job_finishes(spark):
    key = "spark.sql.codegen.maxFields"
    first_started = Event()
    second_started = Event()
    first_finished = Event()

    def run_first_job() -> None:
        for_wide_rows(lambda _: (first_started.set(), second_started.wait(60)))(spark)
        first_finished.set()

    def run_second_job() -> str:
        first_started.wait(60)
        return for_wide_rows(
            lambda _: (
                second_started.set(),
                first_finished.wait(60),
                spark.conf.get(key),
            )
        )(spark)[-1]

    assert (
        run_concurrently(spark, run_first_job, run_second_job)[1],
        spark.conf.get(key, None),
    ) == ("30", None)


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_rerun_replaces_export(spark, data_dir, awkward_dir, tmp_path):
    scoring.export_saved_ranking(spark, data_dir, tmp_path)
    ranked = to_sorted_pandas(
        scoring.export_saved_ranking(spark, awkward_dir, tmp_path), "srch_id", "rank_no"
    )
    export_path = Outputs.of(spark, "test", tmp_path)["ranking"].current_path()
    assert (
        read_csv_lines(export_path)
        == ranked[["srch_id", "prop_id"]].to_csv(index=False).splitlines()
    )


@pytest.mark.usefixtures("small_limits")
def test_searches_are_not_split_across_files(spark, awkward_dir, tmp_path):
    datasets.query_groups(spark, awkward_dir, tmp_path)
    ids_per_file = [
        pd.read_parquet(path).srch_id
        for path in sorted(tmp_path.glob("impressions/*/part-*.parquet"))
    ]
    assert len(ids_per_file) > 1
    assert pd.concat(ids_per_file).is_monotonic_increasing
    assert (
        sum(ids.nunique() for ids in ids_per_file) == pd.concat(ids_per_file).nunique()
    )


def test_compact_files_store_offset_search_ids(spark, data_dir, tmp_path):
    ingest.compact_float_round_trip(spark, data_dir, tmp_path)
    written = pd.concat(
        pd.read_csv(path, usecols=["is_test", "srch_id"])
        for path in tmp_path.glob("*/*/*.gz")
    )
    assert (
        written.srch_id[written.is_test].min() > written.srch_id[~written.is_test].max()
    )


@pytest.mark.parametrize(
    ("job", "patterns"),
    [
        (
            ingest.ingest_impression_csv,
            [
                "impressions/*/is_test=true",
                "impressions/*/is_test=false",
                "quarantine/*",
            ],
        ),
        (
            datasets.search_split,
            [
                f"impressions/*/three_way={name}"
                for name in ("train", "validation", "test")
            ],
        ),
        (prices.price_per_night_by_stay, ["price_per_night_wide/*"]),
        (coverage.archive_overlap_audit, ["archive_overlap/*"]),
        (
            reports.exploration_report,
            [
                "search_funnel/*",
                "missing_values/*",
                "id_coverage/*",
                "significant_pairs/*",
            ],
        ),
        (
            reports.position_study_report,
            ["hotel_exposure/*", "position_anomalies/*", "seasonality/*"],
        ),
    ],
)
def test_jobs_write_output_tables(spark, awkward_dir, tmp_path, job, patterns):
    job(spark, awkward_dir, tmp_path)
    assert [
        pattern for pattern in patterns if not any(tmp_path.glob(f"{pattern}/part-*"))
    ] == []


@pytest.mark.parametrize(
    ("job", "names"),
    [
        (ingest.ingest_impression_csv, ["quarantine"]),
        (
            reports.exploration_report,
            ["missing_values", "search_funnel", "id_coverage", "position_bias"],
        ),
        (
            reports.position_study_report,
            ["hotel_exposure", "position_anomalies", "seasonality"],
        ),
    ],
)
def test_side_outputs_match_reference_sql(spark, awkward_dir, tmp_path, job, names):
    job(spark, awkward_dir, tmp_path)
    statement_names = {
        "quarantine": "ingest_quarantine",
        "missing_values": "missing_value_report",
    }
    for table in names:
        written_df = Outputs.of(spark, "test", tmp_path)[table].read()
        assert_same_table(
            written_df,
            expected_table(
                load_statement(statement_names.get(table, table)), awkward_dir
            ),
        )


def test_wide_price_table_matches_pivoted_long_table(spark, data_dir, tmp_path):
    country_col = "visitor_location_country_id"
    long_pdf = to_sorted_pandas(
        prices.price_per_night_by_stay(spark, data_dir, tmp_path), country_col
    )
    wide_pdf = to_sorted_pandas(
        Outputs.of(spark, "test", tmp_path)["price_per_night_wide"].read(), country_col
    ).set_index(country_col)
    expected = long_pdf.pivot(
        index=country_col, columns="srch_length_of_stay", values="price_per_night"
    ).add_prefix("nights_")
    pd.testing.assert_frame_equal(wide_pdf, expected, check_names=False)


def test_stays_over_one_year_get_separate_price_columns(spark, tmp_path):
    schema = "visitor_location_country_id long, prop_id long, srch_length_of_stay int, price_usd double"
    records = [
        (7, 2, 1, 100.0),
        (7, 2, 2, 180.0),
        (7, 2, 367, 367 * 50.0),
        (7, 2, 1000, 1000 * 40.0),
    ]
    for name, table_records in (
        (tables.LABELLED, records[:3]),
        (tables.UNLABELLED, records[3:]),
    ):
        create_small_df(spark, table_records, schema).write.parquet(
            tables.table_path(tmp_path, name)
        )
    prices.price_per_night_by_stay(spark, tmp_path, tmp_path / "out")
    (wide_row,) = (
        Outputs.of(spark, "test", tmp_path / "out")["price_per_night_wide"]
        .read()
        .collect()
    )
    expected_prices = {
        "nights_1": 100,
        "nights_2": 90,
        "nights_367": 50,
        "nights_1000": 40,
    }
    assert wide_row.asDict() == {"visitor_location_country_id": 7} | expected_prices


@pytest.mark.usefixtures("small_limits")
def test_single_row_upsert_rewrites_only_one_file(spark, data_dir, tmp_path):
    shutil.copyfile(
        *(
            tables.table_path(directory, tables.LABELLED)
            for directory in (data_dir, tmp_path)
        )
    )
    updated_row = tables.read_labelled_log(spark, data_dir).limit(
        1
    ).toArrow().to_pylist()[0] | {"position": 99}
    line = {"line_id": 1, "is_test": False, "raw_line": csv_line(updated_row, True)}
    write_table(tmp_path, tables.DELIVERED_LINES, [line])
    merged_df = ingest.merge_delivered_impressions(spark, tmp_path, tmp_path / "out")
    assert rows(
        merged_df.where("merge_action != 'kept'").select("position", "merge_action")
    ) == [(99, "updated")]

    original_files = json.loads(
        min(tmp_path.glob("out/impressions/manifest-*")).read_text()
    )["files"]
    assert [
        any(path.endswith(file["path"]) for path in merged_df.inputFiles())
        for file in original_files
    ].count(False) == 1
    assert len(original_files) == 3


def test_validation_continues_when_column_types_change(spark, awkward_dir, tmp_path):
    type_changes = {
        "position": "bigint(position)",
        "random_bool": "string(random_bool)",
        "price_usd": "array(price_usd)",
    }
    drifted_df = tables.read_labelled_log(spark, awkward_dir).withColumns(
        {name: F.expr(sql) for name, sql in type_changes.items()}
    )
    drifted_df.write.parquet(tables.table_path(tmp_path, tables.LABELLED))
    shutil.copyfile(
        *(
            tables.table_path(directory, tables.UNLABELLED)
            for directory in (awkward_dir, tmp_path)
        )
    )
    report_df = quality.validate_impression_logs(spark, tmp_path, tmp_path / "out")
    assert_same_table(
        report_df,
        expected_table(load_statement("validate_impression_logs"), awkward_dir),
    )
    findings = rows(Outputs.of(spark, "test", tmp_path / "out")["findings"].read())
    assert [finding.split(": ")[1] for _, finding in findings] == sorted(type_changes)


def test_validation_warns_of_schema_drift_and_missing_flags(
    spark, data_dir, tmp_path: Path, caplog
):
    drifted_df = (
        tables.read_labelled_log(spark, data_dir)
        .drop("booking_bool")
        .withColumn("coupon", F.lit(1))
    )
    drifted_df.write.parquet(tables.table_path(tmp_path, tables.LABELLED))
    tables.read_unlabelled_log(spark, data_dir).write.parquet(
        tables.table_path(tmp_path, tables.UNLABELLED)
    )
    assert quality.validate_impression_logs(spark, tmp_path).count() == 12
    assert "coupon: expected no such column" in caplog.text
    assert "lacks booking_bool" in caplog.text
