"""Property tests on random made-up trees and names (each example is one Spark job)."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cpelens.operators import catalogs as C
from cpelens.operators import reconcile as R
from cpelens.operators import trees

token = st.sampled_from(["a", "o", "h", "acme", "x", "", "*", "-", "\\:", "é"])
names = st.lists(token, min_size=10, max_size=15).map(lambda t: "cpe:2.3:" + ":".join(t))
match = st.one_of(
    names.map(lambda n: {"cpe23Uri": n, "vulnerable": True}),
    st.just({"vulnerable": False}),
    st.just({"cpe23Uri": 3}),
)
tree = st.recursive(
    st.fixed_dictionaries({}, optional={"cpe_match": st.lists(match, max_size=3), "children": st.just([])}),
    lambda kids: st.fixed_dictionaries(
        {"children": st.lists(kids, max_size=3)}, optional={"cpe_match": st.lists(match, max_size=2), "operator": st.sampled_from(["AND", "OR"])}
    ),
    max_leaves=12,
)
forests = st.lists(st.lists(tree, max_size=3), min_size=1, max_size=25)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def expected(forest):
    out = []
    stack = list(forest)
    while stack:
        n = stack.pop()
        kids = n.get("children")
        if isinstance(kids, list) and kids:
            stack.extend(kids)
        else:
            out.extend(n.get("cpe_match", []))
    return None if any(not isinstance(m.get("cpe23Uri"), str) for m in out) else sorted(m["cpe23Uri"] for m in out)


def walked(spark, forests):
    rows = [(str(i), json.dumps(f)) for i, f in enumerate(forests)]
    df = spark.createDataFrame(rows, "id string, nodes_json string")
    got = {}
    for r in trees.item_matches(df, ["id"]).collect():
        got.setdefault(r["id"], []).append(r["uri"])
    return got


@SETTINGS
@given(forests)
def test_walk_equals_plain_walk(spark, fs):
    got = walked(spark, fs)
    for i, f in enumerate(fs):
        exp = expected(f)
        assert sorted(got.get(str(i), [])) == (exp or [])


@SETTINGS
@given(forests)
def test_wrapping_in_a_parent_keeps_the_names(spark, fs):
    wrapped = [[{"children": [n], "cpe_match": [{"cpe23Uri": "cpe:2.3:a:decoy:x:1:*:*:*:*:*:*:*"}]} for n in f] for f in fs]
    a, b = walked(spark, fs), walked(spark, wrapped)
    assert {k: sorted(v) for k, v in a.items()} == {k: sorted(v) for k, v in b.items()}


@SETTINGS
@given(st.lists(st.tuples(token, token, token), max_size=40), st.lists(st.tuples(token, token, token), max_size=40))
def test_semi_and_anti_partition_the_left_side(spark, left, right):
    schema = "part string, vendor string, product string"
    l_df, r_df = spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)
    semi = [tuple(r) for r in R.present_in(l_df, r_df).collect()]
    anti = [tuple(r) for r in R.absent_from(l_df, r_df).collect()]
    assert sorted(semi + anti) == sorted(left)
    products = {r[2] for r in right}
    assert all(r[2] in products for r in semi) and all(r[2] not in products for r in anti)
    counts = C.count_by(C.catalog(l_df), ["part", "vendor"]).collect()
    assert sum(r["count"] for r in counts) == len(set(left))
