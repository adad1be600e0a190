"""Plate variant clusters against a union-find brute force, and held-out
checks of the models."""

from collections import Counter, defaultdict

from citeflow import queries as q


def brute_force_clusters(rows):
    makes, tickets = defaultdict(set), Counter()
    for plate, make in rows:
        tickets[plate] += 1
        if make is not None:
            makes[plate].add(make)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_len = defaultdict(list)
    for p in makes:
        by_len[len(p)].append(p)
    for ps in by_len.values():
        for i, a in enumerate(ps):
            for b in ps[i + 1:]:
                if sum(x != y for x, y in zip(a, b)) == 1 and makes[a] & makes[b]:
                    parent[find(a)] = find(b)
    comps = defaultdict(list)
    for p in list(parent):
        comps[find(p)].append(p)
    out = {}
    for members in comps.values():
        if len(members) >= 2:
            cid = min(members, key=lambda s: s.encode("utf-8"))
            for m in members:
                out[m] = (cid, len(members), tickets[m])
    return out


def test_made_up_variants(spark):
    from citeflow.plans.clusters import plate_variant_clusters
    # made-up plates: a chain ABC1-ABC2-ABD2 on one make, and a pair on different makes
    rows = [("ABC1", "FORD"), ("ABC2", "FORD"), ("ABD2", "FORD"), ("ABD2", None), ("XY1", "BMW"), ("XY2", "KIA"),
            ("abc1", "FORD"), ("ZZZZ", None)]
    df = spark.createDataFrame(rows, "plate_id string, vehicle_make string")
    got = {r.plate_id: (r.cluster_id, r.cluster_size, r.tickets) for r in plate_variant_clusters(spark, df).collect()}
    assert got == brute_force_clusters(rows)
    assert got["ABD2"] == ("ABC1", 3, 2)


def test_clusters_match_brute_force(spark, odd_dir):
    rows = [(r.plate_id, r.vehicle_make) for r in q.offenders(spark, odd_dir).select("plate_id", "vehicle_make").collect()]
    got = {r.plate_id: (r.cluster_id, r.cluster_size, r.tickets) for r in q.plate_variant_clusters(spark, odd_dir).collect()}
    assert got == brute_force_clusters(rows)
