"""Identity clusters against a brute-force union-find over the member rows."""

import re

import pytest

from hearthbook.jobs import service as jobs
from hearthbook.sources.tables import read_table


def _brute(rows):
    parent = {r["member_id"]: r["member_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_value = {}
    for r in rows:
        keys = []
        if r["email"] is not None:
            keys.append(("e", r["email"].strip(" ").lower()))
        if r["phone"] is not None:
            d = re.sub(r"[^0-9]", "", r["phone"])
            if len(d) >= 7:
                keys.append(("p", d))
        for k in keys:
            if k in by_value:
                a, b = find(by_value[k]), find(r["member_id"])
                parent[max(a, b)] = min(a, b)
            else:
                by_value[k] = r["member_id"]
    groups = {}
    for m in parent:
        groups.setdefault(find(m), set()).add(m)
    return {m: (min(g), len(g)) for g in groups.values() for m in g}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clusters_match_union_find(spark, sf001, odd, folder):
    path = sf001 if folder == "sf0.01" else odd
    got = {r.member_id: (r.cluster_id, r.cluster_size)
           for r in jobs.svc_member_identity_clusters(spark, path).collect()}
    rows = [r.asDict() for r in read_table(spark, path, "svc_members").collect()]
    assert got == _brute(rows)
