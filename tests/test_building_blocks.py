"""Tests for running aggregates, connected components, keyed tables and input validation."""

from random import Random

import pytest
from pyspark.sql.functions import col, lit, raise_error

from reelgate.operators.components import connected_components
from reelgate.operators.sequences import (
    Sequences,
    running_max,
    latest,
    running_count,
    next_non_null,
)
from reelgate.plans import audits, backfill, ingest
from reelgate.session import override_conf
from reelgate.settings import Settings
from reelgate.sinks.keyed import KeyedTable, open_table
from reelgate.sources.tables import SchemaMismatchError
from reelgate.storage import Folder
from tests.support.tables import land_records, make_key_history


def test_running_aggregates_span_hot_key_slices(spark, sliced):
    rng = Random(3)
    values_by_key = {
        key: rng.choices([None] * 60 + [-5, 1, 9], k=size)
        for key, size in enumerate([700, 9, 1])
    }
    rows = [
        (key, index, value)
        for key, values in values_by_key.items()
        for index, value in enumerate(values)
    ]
    sequences = Sequences.of(
        spark.createDataFrame(rows, "key int, place int, value int"), ["key"], ["place"]
    )
    value = col("value")
    scanned = sequences.scan(
        last=latest(value),
        next=next_non_null(value),
        top=running_max(value),
        seen=running_count(value > 0),
    )
    assert sequences.slicing.cuts > 5

    actual = scanned.rows.collect()
    assert len(actual) == len(rows)
    for row in actual:
        preceding = [x for x in values_by_key[row.key][: row.place] if x is not None]
        following = [
            x for x in values_by_key[row.key][row.place + 1 :] if x is not None
        ]
        assert (row.last, row.next) == (
            (preceding or [None])[-1],
            (following or [None])[0],
        )
        assert (row.top, row.seen) == (
            max(preceding, default=None),
            sum(x > 0 for x in preceding),
        )


def test_connected_components_of_chain_star_and_cycle(spark, tmp_path):
    chain = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(599)]
    star = [("s9", f"s{i}") for i in range(100, 399)]
    cycles = [("x", "y"), ("y", "z"), ("z", "x"), ("q", "q")]
    edges_df = spark.createDataFrame(
        [*chain, *star, *star, *cycles], "a string, b string"
    )
    members = connected_components(edges_df, Folder(spark, str(tmp_path))).collect()
    expected = {
        "c": ("c0000", 600),
        "s": ("s100", 300),
        **dict.fromkeys("xyz", ("x", 3)),
    }
    assert len(members) == len({row.node for row in members}) == 903
    assert all((row.root, row.size) == expected[row.node[0]] for row in members)


def test_keyed_table_inserts_updates_deletes_and_compacts(spark, tmp_path):
    def make_changes_df(*rows):
        return spark.sql(
            f"values {', '.join(map(str, rows))} as t(key, value, is_deleted)"
        )

    folder = Folder(spark, str(tmp_path))
    expected = {}
    rng = Random(4)
    table = KeyedTable(
        folder,
        make_changes_df((0, 0, False)).drop("is_deleted").schema,
        ["key"],
        max_changes=2,
    )
    assert table.read().isEmpty()
    for version in range(9):
        deleted_key, *upserted_keys = rng.sample(range(6), 3)
        assert table.merge(
            version,
            make_changes_df(
                (deleted_key, -1, True),
                *((key, version, False) for key in upserted_keys),
            ),
        )
        expected.pop(deleted_key, None)
        expected.update(dict.fromkeys(upserted_keys, version))
        assert dict(open_table(folder).collect()) == expected
    assert len(list(tmp_path.glob("rows-*"))) <= 4

    assert not table.merge(8, make_changes_df((0, 99, False)))
    with pytest.raises(Exception, match="staged failure"):
        table.merge(
            9,
            make_changes_df((0, 99, False)).withColumn(
                "value", raise_error("staged failure").cast("int")
            ),
        )
    assert dict(open_table(folder).collect()) == expected


@pytest.mark.parametrize(
    "job", [backfill.rated_movies_batch, ingest.archive_inputs_stream]
)
def test_rejects_input_with_missing_column_or_wrong_type(spark, tmp_path, job):
    data_dir = land_records(tmp_path, make_key_history("k", "MR"))
    invalid_path = str(tmp_path / "changed")
    movies_df = spark.read.parquet(f"{data_dir}/movie_records.parquet")
    movies_df.drop("title").withColumn("rating", lit("five")).write.parquet(
        invalid_path
    )
    with pytest.raises(
        SchemaMismatchError,
        match="title is missing, expected string; rating is string, expected int",
    ):
        job(spark, data_dir, Settings(inputs={"movie_records": invalid_path}))


def test_unbalanced_ledger_fails_validation(spark):
    columns = "movie_key, movies, ratings, tombstones, pairs, superseded, cancelled, waiting_side"
    with pytest.raises(Exception, match="key 'k' do not balance"):
        audits.validate_ledger(
            spark.sql(f"values ('k', 2, 1, 0, 1, 0, 0, null) as t({columns})")
        ).collect()


def test_override_conf_restores_original_values(spark):
    conf_keys = [
        "spark.sql.shuffle.partitions",
        "spark.sql.streaming.stateStore.providerClass",
    ]
    original_values = [spark.conf.get(key) for key in conf_keys]
    with override_conf(spark, dict.fromkeys(conf_keys, "3")):
        assert [spark.conf.get(key) for key in conf_keys] == ["3", "3"]
    assert [spark.conf.get(key) for key in conf_keys] == original_values
