from cpelens.operators.fuzzy import nearest_products
from cpelens.operators.graphs import connected_components, deprecation_chains
from cpelens.schemas import CPE_DICTIONARY


def brute(probes, catalog, tau=3):

    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]

    out = set()
    for p in probes:
        d = [(c[2], lev(p[2], c[2])) for c in catalog if c[:2] == p[:2]]
        d = [x for x in d if x[1] <= tau]
        if d:
            best = min(x[1] for x in d)
            out |= {(*p, c, dd) for c, dd in d if dd == best}
    return out


def test_nearest_products_equals_brute_force(spark):
    # Made-up product names, including short, empty and non-ASCII ones.
    catalog = [("a", "v", p) for p in ["widget", "widgets", "gadget", "w", "", "ab", "xyzzy_long_name", "café", "widgex"]]
    catalog += [("a", "w", "widget"), ("o", "v", "widget")]
    probes = [("a", "v", p) for p in ["wdget", "widgte", "x", "abcd", "xyzzy_lng_nme", "cafe", "zzzzzzzzzzzz", "wi"]]
    c = spark.createDataFrame(catalog, "part string, vendor string, product string")
    p = spark.createDataFrame(probes, "part string, vendor string, product string")
    got = {tuple(r) for r in nearest_products(p, c).collect()}
    assert got == brute(probes, catalog)


def dict_rows(entries):
    rows = []
    for i, (name, deprecated, by) in enumerate(entries, 1):
        rows.append((i, None, [{"name": "name", "value": name}], [{"lang": "en-US", "text": "t"}], None, deprecated, None, by, None))
    return rows


def test_deprecation_chains_follow_links_and_stop_at_cycles(spark):
    entries = [
        ("n1", True, ["n2"]),
        ("n2", True, ["n3", "n4"]),
        ("n3", None, None),
        ("n4", True, ["n5"]),
        ("n5", False, None),
        ("c1", True, ["c2"]),
        ("c2", True, ["c1"]),
        ("d1", True, ["nowhere"]),
        ("e1", True, []),
    ]
    df = spark.createDataFrame(dict_rows(entries), CPE_DICTIONARY)
    got = {r["name"]: (r["resolved"], r["hops"]) for r in deprecation_chains(df).collect()}
    assert got["n1"] == (["n3", "n5"], 3)
    assert got["n2"] == (["n3", "n5"], 2)
    assert got["n4"] == (["n5"], 1)
    assert got["c1"] == ([], None) and got["c2"] == ([], None)
    assert got["d1"] == ([], None) and got["e1"] == ([], None)


def test_components_join_through_shared_groups(spark):
    edges = [("g1", "a"), ("g1", "b"), ("g2", "b"), ("g2", "c"), ("g3", "d"), ("g4", "e"), ("g4", "f"), ("g5", "f"), ("g5", "a")]
    df = spark.createDataFrame(edges, "g string, v string")
    got = {r["v"]: (r["label"]["v"], r["size"]) for r in connected_components(df, "g", ["v"]).collect()}
    assert got == {"a": ("a", 5), "b": ("a", 5), "c": ("a", 5), "e": ("a", 5), "f": ("a", 5), "d": ("d", 1)}


def test_product_matcher_names_the_variant(spark):
    from cpelens.operators.fuzzy import match_products
    from cpelens.operators.mentions import COMPANY_SUFFIXES

    # Made-up spellings: a suffixed vendor, a capitalised vendor, an escape, a typo, a stranger.
    schema = "part string, vendor string, product string"
    d = spark.createDataFrame([("a", "acme", "widget"), ("a", "acme", "gadget"), ("a", "b&c", "dialer")], schema)
    c = spark.createDataFrame(
        [("a", "acme_inc", "widget"), ("a", "Acme", "gadget"), ("a", "b\\&c", "dialer"), ("a", "acme", "widgte"), ("a", "acme", "zzzzzz"), ("a", "acme", "widget")],
        schema,
    )
    got = {(r["vendor"], r["product"]): (r["dict_vendor"], r["dict_product"], r["distance"], r["reason"]) for r in match_products(c, d, COMPANY_SUFFIXES).collect()}
    assert got == {
        ("acme_inc", "widget"): ("acme", "widget", 0, "vendor_suffix"),
        ("Acme", "gadget"): ("acme", "gadget", 0, "case_or_escape"),
        ("b\\&c", "dialer"): ("b&c", "dialer", 0, "case_or_escape"),
        ("acme", "widgte"): ("acme", "widget", 2, "spelling"),
    }
