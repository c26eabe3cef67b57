"""Check block-wise row numbering, lag/lead and as-of joins against non-blocked equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lead, row_number, when

from ledgersync.operators import lists, ordered
from ledgersync.operators.keys import allocate_keys
from tests.support import assert_rows, to_multiset, make_df


@pytest.fixture(autouse=True)
def only_the_hot_key_is_a_long_group(as_if_large, monkeypatch):
    monkeypatch.setattr(ordered, "LONG_GROUP", 80)


def generate_skewed_rows(seed, n_rows):
    """Generate ``(key, time, id)`` rows, about half on one hot key, with tied and null times."""
    rng = random.Random(seed)
    keys = [rng.choice(["hot", rng.choice("abcxyz")]) for _ in range(n_rows)]
    return [(key, rng.choice([None, *range(30)]), n) for n, key in enumerate(keys)]


@pytest.mark.parametrize("scan", [ordered.scan, ordered.scan_in_blocks])
def test_scan_matches_window_functions_when_groups_span_blocks(scan):
    df = make_df("key string, time long, id long", generate_skewed_rows(1, 600))
    sparse_id = when(col("id") % 150 == 0, col("id"))
    scanned_df = scan(
        df.union(df),
        "key",
        ["time", "id"],
        number=ordered.position(),
        total=ordered.running_total(col("id")),
        before=ordered.previous_non_null(sparse_id),
        after=ordered.next_value(col("id")),
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = df.select(
        "*",
        row_number().over(window),
        F.sum("id").over(window),
        last(sparse_id, True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        lead("id").over(window),
    )
    assert to_multiset(scanned_df) == to_multiset(expected_df)


@pytest.mark.parametrize("inclusive", [True, False])
def test_as_of_join_finds_latest_prior_version(inclusive):
    events = generate_skewed_rows(2, 300)
    versions = generate_skewed_rows(3, 40)

    def to_sort_key(time):
        return -1 if time is None else time

    def get_latest_version_id(key, time):
        key_versions = [(to_sort_key(t), n) for k, t, n in versions if k == key]
        return max(
            (v for v in key_versions if v[0] < to_sort_key(time) + inclusive),
            default=(None, None),
        )[1]

    joined_df = ordered.as_of_join(
        make_df("key string, at long, event long", events),
        make_df("key string, time long, id long", versions),
        "key",
        "at",
        ("time", "id"),
        inclusive,
    )
    assert_rows(
        joined_df,
        "event version.id",
        [(n, get_latest_version_id(key, time)) for key, time, n in events],
    )


@pytest.mark.parametrize("at_least", [1, 3])
def test_collect_ordered_returns_one_sorted_list_per_group_of_any_size(
    monkeypatch, at_least
):
    monkeypatch.setattr(ordered, "LONG_GROUP", 17)
    monkeypatch.setattr(lists, "ITEMS_PER_PIECE", 17)
    rows = [*generate_skewed_rows(4, 200), ("alone", 0, 200)]
    reversed_df = make_df("key string, time long, id long", rows[::-1])
    collected_df = lists.collect_ordered(
        reversed_df, "key", ["id"], lambda xs: xs["id"], at_least=at_least
    )
    groups = {key: [n for k, _, n in rows if k == key] for key, _, _ in rows}
    expected = [
        (key, ids, len(ids)) for key, ids in groups.items() if len(ids) >= at_least
    ]
    assert_rows(collected_df, "key packed n_items", expected)


@pytest.mark.parametrize(("taken", "first"), [([(3, None), (1, 70)], 71), ([], 1)])
def test_allocated_keys_are_consecutive_after_existing_max(taken, first):
    parents = random.Random(5).sample(range(-(10**15), 10**15), 500)
    existing_df = make_df("a long, b long", taken)
    keyed_df = allocate_keys(
        make_df("parent long", zip(parents)), existing_df, ["parent"]
    )
    assert_rows(keyed_df, "id parent", enumerate(sorted(parents), first))


def test_allocate_keys_handles_empty_input():
    assert allocate_keys(
        make_df("parent long", []), make_df("id long", [(1,)]), ["parent"]
    ).isEmpty()
