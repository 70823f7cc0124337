"""Identity clusters against a union-find on made-up identifiers, including a long chain."""

from cohortkit.plans.identity import CROSSWALK_KINDS, identity_clusters


def _union_find(groups):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for g in groups:
        g = [n for n in g if n]
        for n in g:
            find(n)
        for a, b in zip(g, g[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    clusters = {}
    for n in parent:
        clusters.setdefault(find(n), []).append(n)
    return {n: (min(members), len(members)) for members in clusters.values() for n in members}


def test_clusters_match_union_find(spark):
    # Made-up IDs: a chain P1-S1-P2-S2-... across registry rows, a crosswalk row tying
    # P1 to a barcode, an empty contrast ID and a lone patient.
    chain = [(f"P{i}", f"S{i}") for i in range(1, 9)] + [(f"P{i + 1}", f"S{i}") for i in range(1, 8)]
    samples = spark.createDataFrame(chain + [("P99", None)], "patient_id string, sample_id string")
    crosswalk = spark.createDataFrame(
        [("P1", "U1", "C1", "SUBJ1", "BC1", "")],
        ", ".join(f"{k} string" for k in CROSSWALK_KINDS))
    got = {(r.kind, r.value): (r.cluster, r.size) for r in identity_clusters(crosswalk, samples).collect()}
    groups = [[f"portal_patient_id:{p}", f"sample_id:{s}" if s else None] for p, s in chain + [("P99", None)]]
    groups.append(["portal_patient_id:P1", "lab_patient_uuid:U1", "clinic_patient_uuid:C1",
                   "clinic_subject_id:SUBJ1", "lab_barcode:BC1"])
    expected = _union_find(groups)
    assert {f"{k}:{v}": c for (k, v), c in got.items()} == expected
