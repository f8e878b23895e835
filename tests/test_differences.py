"""Differences between snapshots equal a comparison of every row."""

import random
from decimal import Decimal

from lotwise.operators.differences import BLOCK_KEYS, _compared, differing_rows
from lotwise.plans.changes import snapshot_differences

SCHEMA = "id long, name string, note string, price decimal(10,2)"


def _expected(before, after):
    old, new = ({r[0]: r for r in rows} for rows in (before, after))
    found = set()
    for key in old.keys() | new.keys():
        if key not in old or key not in new:
            found.add((str(key), "added" if key in new else "removed", None))
        elif old[key] != new[key]:
            names = [n for n, a, b in zip(("id", "name", "note", "price"), old[key], new[key]) if a != b]
            found.add((str(key), "changed", ",".join(names)))
    return found


def _found(spark, before, after):
    rows = differing_rows(spark.createDataFrame(before, SCHEMA), spark.createDataFrame(after, SCHEMA)).collect()
    assert len(rows) == len({r.row_key for r in rows})
    return {tuple(r) for r in rows}


def test_equals_a_comparison_of_every_row(spark):
    rng = random.Random(3)
    text = lambda: rng.choice([None, "", " ", "a", "A", "a ", "é"])
    before = [(i, text(), text(), None) for i in range(-5, 6 * BLOCK_KEYS)]
    after = list(before)
    for i in rng.sample(range(2 * BLOCK_KEYS), 60):
        after[i] = (before[i][0], text(), text(), None)
    # Values that move between columns or between two rows of a block.
    after[700] = (before[700][0], None, "x", None)
    before[700] = (before[700][0], "x", None, None)
    after[701], after[702] = (before[701][0], *before[702][1:]), (before[702][0], *before[701][1:])
    after = after[:900] + after[905:] + [(10_000 + i, "new", None, None) for i in range(3)]
    expected = _expected(before, after)
    assert _found(spark, before, after) == expected
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert _found(spark, after, before) == {(k, swap[c], names) for k, c, names in expected}
    assert {c for _, c, _ in expected} == set(swap)


def test_equal_and_empty_snapshots(spark):
    rows = [(i, None, "b", None) for i in range(10)]
    assert _found(spark, rows, rows[::-1]) == set()
    assert _found(spark, [], []) == set()
    assert _found(spark, [], rows) == {(str(i), "added", None) for i in range(10)}


def test_a_day_of_changes(spark, sf0001, tmp_path):
    found = snapshot_differences(spark, sf0001, str(tmp_path)).collect()
    assert len(found) == len({(r.table_name, r.row_key) for r in found})
    for name, folder in (("user_accounts", "assigned"), ("vehicles", "spelt")):
        before = spark.read.parquet(f"{sf0001}/{name}.parquet")
        after = spark.read.parquet(f"{tmp_path}/{folder}/{name}.parquet").select(*before.columns)
        old, new = ({r[0]: r for r in df.collect()} for df in (before, after))
        changes = {(r.row_key, r.change, r.changed_columns) for r in found if r.table_name == name}
        expected = {(str(k), "added", None) for k in new.keys() - old.keys()}
        expected |= {(str(k), "removed", None) for k in old.keys() - new.keys()}
        for k in old.keys() & new.keys():
            names = [c for c in before.columns if old[k][c] != new[k][c]]
            if names:
                expected.add((str(k), "changed", ",".join(names)))
        assert changes == expected and expected


def test_columns_that_rarely_change_travel_as_a_digest(spark):
    before = [(i, "a", "b", Decimal(1)) for i in range(300)]
    after = [(i, "a", "c" if i == 7 else "b", Decimal(2)) for i in range(300)]
    old, new = (spark.createDataFrame(rows, SCHEMA) for rows in (before, after))
    found = _compared(old, new, ["price"]).collect()
    assert {tuple(r.changed) for r in found} == {("price",)} and len(found) == 300
    assert [r.key for r in found if r.others] == [7]
    assert _found(spark, before, after) == _expected(before, after)
