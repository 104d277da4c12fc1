import random
from datetime import date

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from forecourt.jobs import dashboard
from forecourt.sources.csv_files import read_csv, write_csv
from forecourt.sources.records import read_records
from forecourt.sources.serving import open_store
from forecourt.sources.tables import AppendTable, UpsertTable, VersionedTable
from forecourt.sources.topics import FolderTopic, open_topic
from forecourt.workspace import materialize, scratch_scope
from tests.builders import START, csv_line, make_df, make_listing, listings, settings
from tests.compare import assert_same_rows, collect_rows

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "200",
    "spark.sql.files.openCostInBytes": "0",
}
SMALL_SPLIT_CONF["spark.sql.execution.arrow.maxRecordsPerBatch"] = "7"
EDGE_CASE_TEXTS = [
    "plain",
    " padded ",
    "a,b",
    '"',
    'say "hi"',
    "two\nlines",
    '\n",\n"\n',
    "back\\",
    "#x",
    "ü🚗",
    "long\n" * 150,
]


def test_csv_round_trip_preserves_values_and_infers_types(spark, tmp_path):
    rows = [
        make_listing(modelName=text, dealerId="12d")
        for text in [*EDGE_CASE_TEXTS, "a\rb", "a\r\nb", " ", None]
    ] + [{}]
    original_df = listings(spark, rows)
    write_csv(listings(spark, [make_listing(vin="replaced")]), str(tmp_path))
    write_csv(original_df, str(tmp_path))
    loaded_df = read_csv(spark, str(tmp_path), infer=True)
    assert loaded_df.dtypes == original_df.dtypes
    assert_same_rows(loaded_df, original_df)


def test_schema_inference_picks_narrowest_type_that_fits_all_rows(spark, tmp_path):
    columns = {
        "int": ["1", "", "-2147483648"],
        "bigint": ["1", "2147483648", ""],
        "double": ["1", "5.0", "9" * 20],
        "date": ["2020-02-29", "", ""],
        "boolean": ["true", "FALSE", ""],
        "string mixed": ["1", "true", ""],
        "string month": ["2019-05", "", ""],
        "string.empty": ["", "", ""],
    }
    (tmp_path / "a.csv").write_text(
        "\n".join(map(csv_line, [columns, *zip(*columns.values())]))
    )
    inferred_types = [
        dtype for _, dtype in read_csv(spark, str(tmp_path), infer=True).dtypes
    ]
    assert inferred_types == [
        "int",
        "bigint",
        "double",
        "date",
        "boolean",
        "string",
        "string",
        "string",
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_records_are_parsed_across_split_boundaries(spark, tmp_path, ending):
    rng = random.Random(0)
    expected = []
    for name in ("a.csv", "b.csv", "c.csv"):
        records = ["head"] + [
            rng.choice([csv_line(rng.choices(EDGE_CASE_TEXTS, k=3)), '17" wheel,x', ""])
            for _ in range(40)
        ]
        records += ['x,"never\nclosed'] if name == "b.csv" else ["last"]
        (tmp_path / name).write_bytes(
            (ending.join(records) + (ending if name == "a.csv" else "")).encode()
        )
        expected += [(f"file:{tmp_path / name}", record) for record in records]
    with settings(spark, SMALL_SPLIT_CONF):
        records, _ = read_records(spark, str(tmp_path))
        assert_same_rows(
            records.drop("header"),
            [(line_id, *record) for line_id, record in enumerate(expected, 1)],
        )


def test_hard_returns_confine_unclosed_quote_to_its_record(spark, tmp_path):
    records = ["id,text", '1,"cut', '2,"two\nlines"']
    (tmp_path / "a.csv").write_bytes("\r\n".join(records).encode())
    records_df, _ = read_records(spark, str(tmp_path), hard_returns=True)
    assert_same_rows(records_df.select("line_id", "line"), enumerate(records, 1))


@pytest.mark.parametrize("splits", [{}, SMALL_SPLIT_CONF], ids=["whole", "split"])
def test_csv_rows_are_independent_of_line_ending_column_order_and_split_size(
    spark, tmp_path, splits
):
    rows = [
        (str(index), text, None)
        for index, text in enumerate([*EDGE_CASE_TEXTS, "x\r\ny", "x\r" * 150])
    ]
    for name, ending, column_step in (
        ("a", "\n", 1),
        ("b", "\r\n", -1),
        ("c", "\r", 1),
    ):
        records = [
            csv_line([row[0], *row[1:][::column_step]])
            for row in [("", "free text", "empty"), *rows]
        ]
        (tmp_path / f"{name}.csv").write_bytes(ending.join(["", *records]).encode())
    (tmp_path / "d.csv").write_text("free text\nalone\n")
    with settings(spark, splits):
        df = read_csv(spark, str(tmp_path))
        assert df.columns == ["_c0", "free text", "empty"]
        assert_same_rows(df, [*rows * 3, (None, "alone", None)])


def test_incomplete_version_is_ignored_and_overwritten(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.write(spark.range(1))
    table.write(spark.range(2))
    (tmp_path / "version=1" / "_SUCCESS").unlink()
    assert table.read_newest().count() == 1
    table.write(spark.range(3))
    assert table.complete() == [0, 1] and table.read_newest().count() == 3


def test_expire_only_removes_versions_from_current_run(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).write(spark.range(1))
    table = VersionedTable(spark, str(tmp_path))
    for _ in range(2):
        table.write(spark.range(1))
    table.expire(before=2)
    assert table.complete() == [0, 2]


def test_upserts_are_correct_after_compaction_and_batch_replay(spark, tmp_path):
    schema = "key int, edition int"
    table = UpsertTable(
        spark,
        str(tmp_path),
        ["key"],
        [F.desc("edition")],
        StructType.fromDDL(schema),
        fan_in=2,
    )
    assert table.read().isEmpty()
    rng, latest_by_key = random.Random(0), {}
    for batch_id in range(8):
        rows = [(rng.choice([None, *range(8)]), rng.randrange(100)) for _ in range(6)]
        for _ in range(2):
            table.write(make_df(spark, schema, rows), batch_id)
        assert_same_rows(table.read(before=batch_id), latest_by_key.items())
        for key, edition in rows:
            latest_by_key[key] = max(edition, latest_by_key.get(key, -1))
        assert_same_rows(table.read(), latest_by_key.items())
    assert_same_rows(
        table.read_keys(make_df(spark, "key int", [(None,), (3,), (99,)])),
        [(None, latest_by_key[None]), (3, latest_by_key[3])],
    )
    assert all("level=3/version=7" in path for path in table.read().inputFiles())
    assert sorted(folder.name for folder in tmp_path.glob("level=*/*")) == [
        f"version={n}" for n in (3, 5, 6, 7)
    ]


def test_appends_are_idempotent_and_readable_by_date_partition(spark, tmp_path):
    schema = "day date, n int"
    first_day = date(2021, 1, 1)
    second_day = date(2021, 1, 2)
    table = AppendTable(spark, str(tmp_path), StructType.fromDDL(schema), "day")
    for batch_id in (0, 1, 1):
        table.write(
            make_df(
                spark,
                schema,
                [(day, batch_id) for day in (first_day, second_day, None)],
            ),
            batch_id,
        )
    assert_same_rows(
        table.read(),
        [
            (day, batch_id)
            for day in (first_day, second_day, None)
            for batch_id in (0, 1)
        ],
    )
    assert collect_rows(table.read_slices(["2021-01-02", "2021-01-03"], before=1)) == [
        (second_day, 0)
    ]


def test_offsets_increase_monotonically_across_publishes(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    for positions in ([3, 7], [-2, 0]):
        topic.publish(
            make_df(
                spark,
                "position bigint, key string, value string",
                [(n, "ké", str(n)) for n in positions],
            )
        )
    stored_df = topic.read().selectExpr("msg_offset", "string(key)", "string(value)")
    assert_same_rows(
        stored_df, [(3, "ké", "3"), (7, "ké", "7"), (8, "ké", "-2"), (10, "ké", "0")]
    )


def test_snapshots_expire_only_when_retention_is_configured(spark, tmp_path):
    for name, options, expected_count in (
        ("all", {}, 3),
        ("few", {"snapshotsKept": "2"}, 2),
    ):
        topic = FolderTopic(spark, str(tmp_path / name), options)
        for batch_id in range(3):
            topic.publish(
                make_df(
                    spark, "position bigint, key string, value string", [(0, "", "")]
                ),
                batch_id,
                snapshot=True,
            )
        assert topic.read().count() == expected_count


def test_kafka_topic_uses_connector_options_and_schema(spark, monkeypatch):
    """Mock the Kafka connector with an in-memory list and use a dummy broker address."""
    calls, topic_log = [], []

    def fake_save(writer, **options):
        calls.append(options)
        topic_log.extend(writer._df.collect())

    def fake_load(reader, **options):
        calls.append(options)
        records = [
            (*record, START, offset // 2, offset % 2)
            for offset, record in enumerate(topic_log)
        ]
        base_schema = "key binary, value binary, headers array<struct<key: string, value: binary>>, timestamp timestamp"
        return spark.createDataFrame(
            records, f"{base_schema}, offset bigint, partition int"
        )

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    topic = open_topic(
        spark, "kafka://one.example:9092", "ranking", {"startingOffsets": "earliest"}
    )
    for batch_id, values in ((0, "ab"), (1, "cd"), (1, "cd")):
        rows = [(position, None, value) for position, value in enumerate(values)]
        topic.publish(
            make_df(spark, "position bigint, key string, value string", rows[::-1]),
            batch_id,
            snapshot=True,
        )

    assert_same_rows(
        topic.read_snapshot().selectExpr("msg_offset", "string(value)"),
        [(0, "c"), (1, "d")],
    )
    assert topic.subscribe().select("msg_offset").distinct().count() == 6
    assert all(
        call["format"] == "kafka"
        and call["kafka.bootstrap.servers"] == "one.example:9092"
        for call in calls
    )
    assert (
        calls[0]["topic"] == calls[-1]["subscribe"] == "ranking"
        and calls[-1]["startingOffsets"] == "earliest"
    )


@pytest.mark.parametrize("kind", ["folder", "database"])
def test_publish_replaces_dashboard_serving_table(spark, tmp_path, kind):
    """The database case uses Spark's bundled Derby, embedded and in-memory, with dummy credentials."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    options = {
        "user": "app",
        "password": "made-up",
        "createTableColumnTypes": "modelName VARCHAR(99), brandName VARCHAR(99)",
    }
    store = open_store(
        (
            "jdbc:derby:memory:serving;create=true"
            if kind == "database"
            else str(tmp_path)
        ),
        options,
    )
    assert "made-up" not in repr(store)
    model = "O'Neil 17\""
    dashboard.publish_price_decline(
        listings(spark, [make_listing(modelName=model, vf_ModelYear=1999)]), store
    )
    rows = [
        make_listing(modelName=model, vf_ModelYear=year, askPrice=price)
        for year, price in ((2015, 10.0), (2016, 30.0))
    ]
    published_df = dashboard.publish_price_decline(
        listings(spark, [*rows, make_listing()]), store
    )
    failing_expr = F.when(F.col("AvgPrice") == 10, F.raise_error("stopped")).otherwise(
        1.0
    )
    with pytest.raises(Exception, match="stopped"):
        store.replace(
            dashboard.PRICE_DECLINE_TABLE,
            published_df.withColumn("AvgPrice", failing_expr),
        )
    if kind == "database":
        with pytest.raises(Exception, match="number of values"):
            store.replace(dashboard.PRICE_DECLINE_TABLE, published_df.drop("AvgPrice"))
    curve_df = dashboard.read_published_price_curve(spark, store, model)
    assert collect_rows(curve_df) == [
        ("Acme", model, 2016, 30.0, None, 1),
        ("Acme", model, 2015, 10.0, -20.0, 1),
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3), "kept")
    with scratch_scope(spark):
        scoped_df = materialize(spark.range(3), "passing")
        assert all(
            spark.conf.get("spark.checkpoint.dir") in path
            for path in scoped_df.inputFiles()
        )
        assert scoped_df.count() == 3
    assert outer_df.count() == 3
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        scoped_df.collect()
