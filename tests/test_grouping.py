"""Short lists, new groups and clusters against plain versions; customers and groups are made up."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timezone
from itertools import combinations

import numpy as np

from segmint.operators import grouping, matching, scoring
from segmint.plans import catalog_jobs
from tests.feed_rows import feed_frame, groups_frame, rules_frame

TAGS = scoring.SCORE_NAMES[:9]
COUNTED = "exec_date string, cust_uuid string, tag_counts array<struct<tag_name: string, n: long>>"


def _customers(spark, n=300, seed=1):
    rng = random.Random(seed)
    sets = {}
    for i in range(n):
        centre = rng.choice([TAGS[:4], TAGS[3:7], TAGS[6:]])
        sets[f"c{i}"] = frozenset(t for t in TAGS if rng.random() < (0.85 if t in centre else 0.1)) or frozenset(TAGS[:1])
    sets[None] = frozenset(TAGS[:2])
    rows = [("d", c, [(t, 1) for t in sorted(tags)]) for c, tags in sets.items()]
    return sets, spark.createDataFrame(rows, COUNTED).repartition(3)


def test_shortlist_picks_the_most_useful_group_each_time(spark):
    sets, counted = _customers(spark)
    rng = random.Random(2)
    groups = {f"g{i}": set(rng.sample(TAGS, 3)) for i in range(12)}
    overlaps = matching.score_overlaps(
        counted.select("exec_date", "cust_uuid", scoring.repeated_tags().alias("tags")), groups_frame(spark, [(g, list(t)) for g, t in groups.items()])
    )
    found = grouping.shortlist(grouping.best_groups(overlaps).persist())
    best = []
    for tags in sets.values():
        most = max(len(tags & g) for g in groups.values())
        if most:
            best.append({name for name, g in groups.items() if len(tags & g) == most})
    expected, served = [], 0
    while best:
        name, gained = min(Counter(g for own in best for g in own).items(), key=lambda x: (-x[1], x[0]))
        best = [own for own in best if name not in own]
        served += gained
        expected.append((name, len(expected) + 1, gained, served))
    assert found == expected


def test_candidates_are_the_largest_common_sets_without_a_group(spark):
    sets, counted = _customers(spark)
    common = {}
    for size in range(1, len(TAGS) + 1):
        for tags in combinations(sorted(TAGS), size):
            holders = sum(s.issuperset(tags) for s in sets.values())
            if holders * 100 >= len(sets) * 20:
                common[tags] = holders
    largest = {t: n for t, n in common.items() if len(t) > 1 and not any(set(t) < set(other) for other in common)}
    covered = max(largest)
    groups = groups_frame(spark, [("g1", [f" {t}\t" for t in covered] + ["other"]), ("g2", None)])
    rows = grouping.not_covered(grouping.common_tag_sets(counted, 20), groups).collect()
    assert len(largest) > 2
    assert {tuple(r["tags"]): r["customers"] for r in rows} == {t: n for t, n in largest.items() if t != covered}


def test_clusters_are_near_the_best_and_exact(spark):
    sets, counted = _customers(spark)
    rows = grouping.cluster_customers(counted, 3).collect()
    assert len(rows) == len(sets)
    points = np.array([[t in sets[r["cust_uuid"]] for t in TAGS] for r in rows], dtype=float)
    own = np.array([r["cluster"] for r in rows])
    centres = np.array([points[own == k].mean(axis=0) for k in range(3)])
    apart = np.linalg.norm(points[:, None] - centres, axis=2)
    assert np.allclose(apart[np.arange(len(own)), own], [r["distance"] for r in rows], atol=1e-6)
    assert (apart.min(axis=1) < apart[np.arange(len(own)), own] - 1e-9).mean() <= 0.01
    assert len({(sets[r["cust_uuid"]], r["cluster"]) for r in rows}) == len(set(sets.values()))
    rng, lowest = np.random.default_rng(0), np.inf
    for _ in range(10):
        at = points[rng.choice(len(points), 3, replace=False)]
        for _ in range(50):
            near = np.linalg.norm(points[:, None] - at, axis=2).argmin(axis=1)
            at = np.array([points[near == k].mean(axis=0) if (near == k).any() else at[k] for k in range(3)])
        lowest = min(lowest, (np.linalg.norm(points[:, None] - at, axis=2).min(axis=1) ** 2).sum())
    assert (np.array([r["distance"] for r in rows]) ** 2).sum() <= 1.05 * lowest
    assert grouping.cluster_customers(counted.limit(0), 3).count() == 0


def test_past_dates_keep_the_catalog_of_their_time(spark, scratch_dir):
    def at(day):
        return datetime(2024, 1, day, 12, tzinfo=timezone.utc)

    feed = None
    for day in (1, 3, 5):
        rows = feed_frame(spark, [{"IDENTIFIER_ID": "c1", "MY_NEWPARENT": "true"}], f"2024010{day}", landed_at=at(day))
        feed = rows if feed is None else feed.unionByName(rows)
    upload = "upload_name string, upload_time timestamp, group_uuid string, tags string, compliance string, prompt string, description string, marketing_copy string"
    uploads = [
        ("g.csv", at(2), "g1", "[I_VIP]", "", "", "", ""), ("g.csv", at(2), "g2", "[MY_NEWPARENT]", "", "", "", ""),
        ("g.csv", at(4), "g2", "[I_FA]", "", "", "", ""), ("g.csv", at(4), "g2", "[I_FA]", "", "", "", ""),  # repeats a group
        ("g.csv", at(5), "g1", "[MY_NEWPARENT]", "", "", "", ""), ("g.csv", at(6), "g1", "[I_FA]", "", "", "", ""),
    ]
    log = ("insertId string, timestamp timestamp, receiveTimestamp timestamp, logName string, resource struct<type: string, labels: struct<bucket_name: string>>, "
           "protoPayload struct<methodName: string, resourceName: string, authenticationInfo: struct<principalEmail: string>>")
    tables = {
        "customer_feed": feed, "tag_rules": rules_frame(spark, [("MY_NEWPARENT", 1000, True)]), "access_log": spark.createDataFrame([], log),
        "group_catalog": groups_frame(spark, [("g1", ["MY_NEWPARENT"]), ("g2", ["X"])]), "group_uploads": spark.createDataFrame(uploads, upload),
    }
    for name, table in tables.items():
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    found = catalog_jobs.point_in_time_segmentation(spark, scratch_dir).orderBy("exec_date").collect()
    assert [(r["exec_date"], r["group_uuid"], r["catalog_time"] and r["catalog_time"].astimezone(timezone.utc)) for r in found] == [
        ("20240101", "g1", None), ("20240103", "g2", at(2)), ("20240105", "g1", at(5))
    ]
