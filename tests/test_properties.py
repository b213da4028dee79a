"""Properties checked on generated inputs against brute-force Python versions."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from segmint.operators import catalog, matching
from segmint.operators.catalog import CATALOG_SCHEMA
from tests.feed_rows import groups_frame

TAGS = ["A", "B", "C", "D", " A", "B\t", "", "a"]
_EDGE = re.compile(r"^\s+|\s+$")


def _trim(t):
    return None if t is None else _EDGE.sub("", t)


def brute_best(customers, groups):
    """Reference: every customer against every catalog row, in plain Python."""
    out = {}
    if not groups:
        return out
    for cust, tags in customers:
        cset = {_trim(t) for t in tags if t is not None and _trim(t) != ""}
        per_uuid = {}
        for uuid, gtags in groups:
            gset = {_trim(t) for t in (gtags or []) if t is not None and _trim(t) != ""}
            per_uuid[uuid] = max(per_uuid.get(uuid, 0), len(cset & gset))
        best = max(per_uuid.values())
        if best == 0:
            out[cust] = ("", 0)
        else:
            names = sorted((u for u, v in per_uuid.items() if v == best), key=lambda u: (u is None, u or ""))
            out[cust] = (names[0], best)
    return out


customers_st = st.lists(
    st.tuples(st.sampled_from(["c1", "c2", "c3", "c4"]), st.lists(st.sampled_from(TAGS), max_size=5)),
    min_size=1, max_size=4, unique_by=lambda t: t[0],
)
groups_st = st.lists(
    st.tuples(st.sampled_from(["g1", "g2", "g3", None]), st.one_of(st.none(), st.lists(st.sampled_from(TAGS), max_size=4))),
    min_size=1, max_size=5,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(customers=customers_st, groups=groups_st)
def test_best_group_equals_brute_force(spark, customers, groups):
    cust = spark.createDataFrame(
        [("d", c, t) for c, t in customers], "exec_date string, cust_uuid string, tags array<string>"
    )
    got = {r["cust_uuid"]: (r["group_uuid"], r["overlap"]) for r in matching.best_group(cust, groups_frame(spark, groups)).collect()}
    assert got == brute_best(customers, groups)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(customers=customers_st, groups=groups_st, parts=st.integers(min_value=1, max_value=5))
def test_overlaps_ignore_partitioning(spark, customers, groups, parts):
    cust = spark.createDataFrame(
        [("d", c, t) for c, t in customers], "exec_date string, cust_uuid string, tags array<string>"
    )
    g = groups_frame(spark, groups)
    one = sorted(map(tuple, matching.score_overlaps(cust.coalesce(1), g.coalesce(1)).collect()), key=str)
    many = sorted(map(tuple, matching.score_overlaps(cust.repartition(parts), g.repartition(parts)).collect()), key=str)
    assert one == many


values = st.one_of(st.none(), st.sampled_from(["x", "y", ""]))
tag_text = st.one_of(st.none(), st.sampled_from(["['A', 'B']", "[A,B]", "[]", "A,", "['B']"]))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    stored=st.lists(st.tuples(st.sampled_from(["g1", "g2", "g3"]), st.one_of(st.none(), st.lists(st.sampled_from(["A", "B"]), max_size=2)), values, values, values, values), min_size=1, max_size=3, unique_by=lambda r: r[0]),
    upload=st.lists(st.tuples(st.sampled_from(["g1", "g2", "g4"]), tag_text, values, values, values, values), min_size=1, max_size=3, unique_by=lambda r: r[0]),
)
def test_merge_modes_converge_and_leave_no_diff(spark, stored, upload):
    cat = spark.createDataFrame(stored, CATALOG_SCHEMA)
    up = catalog.parse_group_upload(spark.createDataFrame(
        upload, "group_uuid string, tags string, compliance string, prompt string, description string, marketing_copy string"
    ))
    full = spark.createDataFrame(catalog.merge_changes(cat, up, "all_changed").collect(), CATALOG_SCHEMA)
    assert catalog.diff_cells(full, up, "x", "s").count() == 0
    state = cat
    for _ in range(len(catalog.VALUE_COLUMNS)):
        state = spark.createDataFrame(catalog.merge_changes(state, up, "first_changed").collect(), CATALOG_SCHEMA)
    key = lambda df: sorted((tuple(r) for r in df.collect()), key=str)
    assert key(state) == key(full)
    again = spark.createDataFrame(catalog.merge_changes(full, up, "all_changed").collect(), CATALOG_SCHEMA)
    assert key(again) == key(full)
