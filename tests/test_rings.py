"""Coupon-farming rings equal a plain search over all claims."""

from __future__ import annotations

import random

from shopstream.operators.rings import farming_rings


def plain_rings(claims, alerts):
    """Members with their ring's smallest device, sizes and alerts, by joining sets until none overlap."""
    groups = []
    for mid, uid in claims:
        joined = {("device", mid), ("account", uid)}
        apart = [g for g in groups if not g & joined]
        groups = [*apart, joined.union(*[g for g in groups if g & joined])]
    rows = set()
    for group in groups:
        devices = [m for kind, m in group if kind == "device"]
        raised = sum(a in devices for a in alerts)
        if raised:
            rows |= {(kind, m, min(devices), len(devices), len(group) - len(devices), raised) for kind, m in group}
    return rows


def test_rings_equal_a_plain_search(spark):
    draw = random.Random(1)
    # Made-up claims: small groups, a chain of 60 devices, a device with 200 accounts and an account on 200 devices.
    claims = [(f"m{draw.randrange(80)}", f"u{draw.randrange(120)}") for _ in range(90)]
    claims += [(f"c{i}", f"v{i + k}") for i in range(60) for k in (0, 1)]
    claims += [("hot", f"h{i}") for i in range(200)] + [(f"s{i:03}", "shared") for i in range(200)] + [("same", "same"), ("same", "other")]
    draw.shuffle(claims)
    alerts = ["m1", "m1", "m2", "m3", "c59", "hot", "s150", "without claims"]
    rows = [(mid, uid, "coupon") for mid, uid in claims] * 2 + [("c1", "s", "clickItem"), ("c1", None, "coupon"), ("hot", "v1", None)]
    found = farming_rings(spark.createDataFrame(rows, "mid string, uid string, evid string"), spark.createDataFrame([(a,) for a in alerts], "mid string"))
    result = [tuple(r) for r in found.collect()]
    assert len(set(result)) == len(result) and set(result) == plain_rings(claims, alerts)


def test_no_claims_give_no_rings(spark):
    none = spark.createDataFrame([], "mid string, uid string, evid string")
    assert farming_rings(none, none.select("mid")).count() == 0
