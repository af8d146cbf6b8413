from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from renewcast import files
from renewcast.runtime import configured
from renewcast.sources import csv_files, extracts, snapshots
from renewcast.sources.database import SETTINGS_PREFIX, Database
from renewcast.sources.schemas import (
    EXTRACT_LINES,
    SOURCE_TABLES,
    to_ddl,
    source_table_name,
)
from renewcast.sources.tables import Tables
from renewcast.sources.versioned import VersionedTable
from tests.comparing import assert_same_rows

SUBSCRIPTIONS_TABLE = SOURCE_TABLES["subscriptions"]
HEADER = ",".join(extracts.FIELDS)


@pytest.fixture(scope="module")
def tables(spark, awkward_folder):
    return Tables.from_parquet(spark, awkward_folder)


def write_csv(folder, text: str, name: str = "plans.csv") -> str:
    (folder / name).write_bytes(text.encode())
    return str(folder / name)


@pytest.mark.usefixtures("as_if_large")
def test_snapshot_round_trips_after_overwrite(spark, tables, tmp_path):
    for _ in range(2):
        snapshots.write_snapshot(tables, str(tmp_path))
    restored_tables = Tables.from_csv(spark, str(tmp_path))
    for name in SOURCE_TABLES:
        assert restored_tables[name].dtypes == tables[name].dtypes
        assert_same_rows(
            restored_tables[name].collect(), tables[name].replace("", None).collect()
        )


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = write_csv(
        tmp_path, 'note,fee,id\r\n"two\nlines",3.5,12.0\r\n,,9007199254740993\r\n'
    )
    rows = csv_files.read_csv(spark, path, SUBSCRIPTIONS_TABLE).collect()
    assert_same_rows(rows, [(12, Decimal("3.50")), (9007199254740993, None)])


def test_missing_column_error_includes_column_name(spark, tmp_path):
    with pytest.raises(csv_files.MissingColumnError, match="fee"):
        csv_files.read_csv(
            spark, write_csv(tmp_path, "id,price\n1,2\n"), SUBSCRIPTIONS_TABLE
        )


def test_parse_error_includes_value_column_and_file(spark, tmp_path):
    df = csv_files.read_csv(
        spark, write_csv(tmp_path, "id,fee\n12.5,2\n"), SUBSCRIPTIONS_TABLE
    )
    with pytest.raises(
        Exception, match="Unreadable bigint '12.5' in column id of .*plans.csv"
    ):
        df.collect()


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        ("double", "4d"),
        ("double", "0x1p3"),
        ("decimal(12,2)", "12.345"),
        ("decimal(12,2)", "1e-3"),
        ("timestamp_ntz", "2024-06-01 1"),
        ("timestamp_ntz", "2024-06"),
        ("timestamp_ntz", "2024-06-01 12:00:00+04:00"),
        ("timestamp_ntz", "2024-06-01 12:00:00.0000001"),
    ],
)
def test_malformed_value_is_not_coerced(spark, tmp_path, kind, value):
    # The test values are intentionally malformed.
    df = csv_files.read_csv(spark, write_csv(tmp_path, f"x\n{value}\n"), {"x": kind})
    with pytest.raises(Exception, match="Unreadable"):
        df.collect()


@pytest.mark.parametrize(
    "text", ["id,fee\n1\n", "id,fee\n1,2,3\n", "id,fee,note\n1,2\n"]
)
def test_read_fails_on_wrong_field_count(spark, tmp_path, text):
    with pytest.raises(Exception, match="MALFORMED"):
        csv_files.read_csv(
            spark, write_csv(tmp_path, text), SUBSCRIPTIONS_TABLE
        ).select("id").collect()


def test_single_line_mode_splits_file_into_partitions(spark, tmp_path):
    lines = "".join(f'"a, ""quoted"" note",{id_},1.50\r\n' for id_ in range(2_000))
    path = write_csv(tmp_path, f"note,id,fee\r\n{lines}")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        for single_line, expected_partition_counts in ((False, [1]), (True, [8, 9])):
            df = csv_files.read_csv(spark, path, SUBSCRIPTIONS_TABLE, single_line)
            assert sorted(row.id for row in df.collect()) == list(range(2_000))
            assert (
                df.groupBy(F.spark_partition_id()).count().count()
                in expected_partition_counts
            )


@pytest.mark.parametrize("line_break", ["\n", "\r", "\r\n"])
def test_single_line_mode_rejects_multiline_records(spark, tmp_path, line_break):
    # In single-line mode, the second half of the note would parse as a separate valid record.
    path = write_csv(tmp_path, f'id,fee,note\n1,2,"see{line_break}3,4,below"\n')
    with pytest.raises(csv_files.LineBreakError, match="plans.csv"):
        csv_files.read_csv(spark, path, SUBSCRIPTIONS_TABLE, single_line=True)


def test_read_fails_on_mismatched_headers(spark, tmp_path):
    write_csv(tmp_path, "id,fee\n1,2\n", "a.csv")
    write_csv(tmp_path, "fee,id\n3,4\n", "b.csv")
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_csv(spark, str(tmp_path), SUBSCRIPTIONS_TABLE).collect()


@pytest.fixture(scope="module")
def database_url(spark, tables):
    """Populate an in-memory Derby database in the Spark JVM and return its JDBC URL."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = "jdbc:derby:memory:source_tests;create=true"
    for name in ("subscriptions", "meal_orders", "order_details", "order_histories"):
        df = tables[name].toDF(*[column.upper() for column in tables[name].columns])
        df.limit(0 if name == "subscriptions" else 10_000).write.jdbc(
            url, source_table_name(name)
        )
    return url


@pytest.mark.parametrize("name", ["meal_orders", "order_details", "order_histories"])
def test_jdbc_partitions_cover_all_rows_and_split_hot_key(
    spark, tables, database_url, name
):
    df = Database(spark, database_url, connections=100, slice_rows=200).read(name)
    assert_same_rows(df.collect(), tables[name].collect())
    partition_sizes = df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < df.count() / 4


def test_database_loads_session_config_and_hides_password(spark, database_url):
    with pytest.raises(ValueError, match="spark.renewcast.source.url"):
        Database.from_settings(spark)
    # The password is a dummy test value.
    settings = {"url": database_url, "password": "made-up", "connections": "2"}
    with configured(
        spark, {SETTINGS_PREFIX + key: value for key, value in settings.items()}
    ):
        database = Database.from_settings(spark)
    assert (database.connections, database.options) == (2, {"password": "made-up"})
    assert "made-up" not in repr(database)
    assert database.tables()["subscriptions"].isEmpty()


def test_validate_lines_assigns_first_matching_outcome(spark):
    # The lines are synthetic test data, and most are intentionally malformed.
    valid_line = "1,2,2024-01-01,2024-01-31 23:59:59,,0,2.0,"
    header_with_note = HEADER + ",note"
    cases = [
        (HEADER, valid_line, "good"),
        (header_with_note, valid_line + ',"' + 'say ""hi"",\n' * 20_000 + '"', "good"),
        (HEADER + ",id", valid_line + ",ignored", "good"),
        (HEADER, '"-9223372036854775808",2,"",,,,,', "good"),
        (HEADER.upper(), None, "bad_header"),
        (HEADER, None, "bad_shape"),
        (HEADER, valid_line + ",", "bad_shape"),
        (HEADER, valid_line + "\n", "bad_shape"),
        (header_with_note, valid_line + ',"open', "bad_shape"),
        (header_with_note, valid_line + ',in"side', "bad_shape"),
        (HEADER, HEADER, "bad_value"),
        (HEADER, "9223372036854775808,2,,,,,,", "bad_value"),
        (HEADER, ",2,2023-02-29,,,,,", "bad_value"),
        (HEADER, "+1,2,,,,,,", "bad_value"),
        (HEADER, '"1\n",2,,,,,,', "bad_value"),
        (HEADER, "1,,,,,,,", "missing_key"),
    ]
    run_metadata = ("coast", "run", datetime(2024, 6, 1))
    lines = [
        (line_id, *run_metadata, header, line)
        for line_id, (header, line, _) in enumerate(cases)
    ]
    validated_df = extracts.validate_lines(
        spark.createDataFrame(lines, to_ddl(EXTRACT_LINES))
    )
    outcomes = [row.outcome for row in validated_df.orderBy("line_id").collect()]
    assert outcomes == [outcome for *_, outcome in cases]


def test_quarantine_stores_all_rejected_lines_unchanged(
    spark, awkward_folder, tmp_path
):
    lines_df = extracts.read_lines(spark, awkward_folder)
    validated_df = extracts.validate_lines(lines_df)
    quarantine_df = extracts.quarantine(validated_df, str(tmp_path))
    rejected_df = lines_df.join(
        extracts.get_valid_rows(validated_df), "line_id", "left_anti"
    )
    assert_same_rows(quarantine_df.drop("outcome").collect(), rejected_df.collect())


@pytest.mark.parametrize("region", ["coast/β", ""])
def test_reingesting_run_overwrites_its_valid_and_quarantined_rows(
    spark, tmp_path, region
):
    def ingest(*lines: tuple[int, str, str]) -> list[list[int]]:
        run_at = datetime(2024, 6, 1)
        rows = [
            (line_id, region, run_id, run_at, HEADER, line)
            for line_id, run_id, line in lines
        ]
        valid_df = extracts.ingest(
            spark.createDataFrame(rows, to_ddl(EXTRACT_LINES)), str(tmp_path)
        )
        rejected_df = spark.read.schema("line_id long").parquet(
            str(tmp_path / "quarantine")
        )
        return [
            sorted(row.line_id for row in df.collect())
            for df in (valid_df, rejected_df)
        ]

    # The second line is intentionally malformed.
    valid_line = "1,2,,,,,,"
    invalid_line = "1,x,,,,,,"
    assert ingest(
        (1, "15:00", valid_line), (2, "other", valid_line), (3, "other", invalid_line)
    ) == [[1, 2], [3]]
    assert ingest((1, "15:00", invalid_line)) == [[2], [1, 3]]
    assert ingest((1, "15:00", valid_line)) == [[1, 2], [3]]


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), {"id": "bigint", "step": "int"}, key=["id"]
    )
    expected = {}
    assert table.read().isEmpty()
    for step in range(11):
        updates_df = spark.range(step, step + 3).withColumn("step", F.lit(step))
        table.upsert(
            updates_df, remove=spark.range(step - 2, step - 1) if step % 2 else None
        )
        expected |= dict.fromkeys(range(step, step + 3), step)
        if step % 2:
            expected.pop(step - 2, None)
        assert_same_rows(table.read().collect(), expected.items())
    assert table.version() == 10
    assert all("-0000000000" not in file for file in table.read().inputFiles())


def test_small_upserts_are_compacted_without_full_table_rewrite(spark, tmp_path):
    def open_table() -> VersionedTable:
        schema = {"id": "bigint", "step": "bigint"}
        return VersionedTable(
            spark, str(tmp_path), schema, key=["id"], retained_versions=2
        )

    open_table().replace(spark.range(200_000).withColumn("step", F.lit(-1)))
    table = open_table()
    for step in range(30):
        updates_df = spark.range(step, step + 3, numPartitions=1).withColumn(
            "step", F.lit(step)
        )
        table.upsert(
            updates_df, remove=spark.range(100 + step, 101 + step, numPartitions=1)
        )
        names = files.list_directory(spark, str(tmp_path))
        assert [name for name in names if name.startswith("full")] == [
            "full-0000000000"
        ]
        assert len(names) <= 13

    expected = [
        (id_, min(id_, 29) if id_ < 32 else -1)
        for id_ in (*range(100), *range(130, 150))
    ]
    assert_same_rows(open_table().lookup(spark.range(150)).collect(), expected)
    assert (table.version(), table.read().count()) == (30, 200_000 - 30)

    for step in range(10):
        table.upsert(spark.range(200_000).withColumn("step", F.lit(step)))
    assert table.read().groupBy("step").count().collect() == [(9, 200_000)]
    assert str(tmp_path / "full-0000000000") in table.superseded()


def test_uncommitted_upsert_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), {"id": "bigint"}, key=["id"])
    table.replace(spark.range(3))
    spark.range(100).write.parquet(str(tmp_path / "changes-0000000001"))
    assert (table.version(), table.read().count()) == (0, 3)
    table.upsert(spark.range(5))
    assert (table.version(), table.read().count()) == (1, 5)
    with pytest.raises(ValueError, match="can't go back"):
        table.upsert(spark.range(1), version=0)
