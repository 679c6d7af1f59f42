"""Reports whose exact value a rounding or an overflow could spoil."""

from __future__ import annotations

from support import at, write_tables

from rivulet.plans import indexed_feed, number_feed


def test_small_hours_have_their_exact_sum(spark, workdir):
    lines = [(i, "meter-001", at(i), "1" if i == 0 else "0") for i in range(49)]
    tables = write_tables(spark, workdir, number_lines=lines)
    assert [(r["n_valid"], r["est_sum"]) for r in number_feed.hourly_sum_estimate(spark, tables).collect()] == [(49, 1.0)]


def test_missing_indexes_over_the_whole_64_bit_range(spark, workdir):
    lines = [(1, 7, "host", at(1), "5 1"), (2, 7, "host", at(2), f"5 {2**63 - 1}")]
    tables = write_tables(spark, workdir, indexed_lines=lines)
    row = indexed_feed.connection_index_audit(spark, tables).first()
    assert row["n_missing"] == 2**63 - 3


def test_index_audit_of_each_kind_of_connection(spark, workdir):
    feeds = {1: ["5 1", "5 2", "5 3"], 2: ["5 0", "5 1", "5 -4"], 3: ["5 2", "5 2", "5 5", "x"], 4: ["x 1", None], 5: ["5 0"]}
    lines = [(conn * 10 + i, conn, "host", at(i), line) for conn, own in feeds.items() for i, line in enumerate(own)]
    tables = write_tables(spark, workdir, indexed_lines=lines + lines[:4])
    found = {r["conn_id"]: tuple(r)[2:] for r in indexed_feed.connection_index_audit(spark, tables).collect()}
    # bad, rejected, parsed, lowest, highest, distinct, missing, repeated, zero_start, gap_free
    assert found == {
        1: (0, 0, 3, 1, 3, 3, 0, 0, False, True),
        2: (0, 2, 1, 1, 1, 1, 0, 0, True, False),
        3: (1, 0, 3, 2, 5, 2, 2, 1, False, False),
        4: (2, 0, 0, None, None, 0, None, 0, False, False),
        5: (0, 1, 0, None, None, 0, None, 0, True, False),
    }


def test_missing_runs_across_blocks(spark):
    received = {1: [1, 2, 5, 6, 7, 30], 2: [4], 3: [1], 4: [9, 10, 11]}
    rows = spark.createDataFrame([(c, i) for c, own in received.items() for i in own + own[:1]], "conn_id long, idx long")
    expected = {(1, 3, 4, 2), (1, 8, 29, 22), (2, 1, 3, 3), (4, 1, 8, 8)}
    for block in (1, 4, 10, indexed_feed.INDEX_BLOCK):
        assert {tuple(r) for r in indexed_feed.missing_runs(rows, block).collect()} == expected
