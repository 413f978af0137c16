"""Every yearly item has one outcome, and the counts agree with what is loaded."""

import os

from cpelens.operators import names as N
from cpelens.plans import queries as Q
from cpelens.schemas import CVE_ITEMS

# Made up for the test, with deliberately broken trees.
NAME = "cpe:2.3:a:acme:widget:1.0:*:*:*:*:*:*:*"
TREES = {
    "missing": None,
    "broken": '[{"cpe_match": [',
    "no_array": "{}",
    "no_uri": '[{"cpe_match": [{"vulnerable": true}]}]',
    "empty": "[]",
    "good": f'[{{"cpe_match": [{{"cpe23Uri": "{NAME}"}}, {{"cpe23Uri": "{NAME}"}}, {{"cpe23Uri": "cpe:2.3:a:acme"}}]}}]',
}


def test_outcomes(spark):
    rows = [(key, "nvdcve-1.1-2002.json", *[None] * 9, tree) for key, tree in TREES.items()]
    rows += [rows[-1], ("good", "nvdcve-1.1-modified.json", *rows[-1][2:])]
    found = {r["outcome"]: tuple(r)[2:] for r in N.load_audit(spark.createDataFrame(rows, CVE_ITEMS)).collect()}
    assert found == {
        "nodes_missing": (1, 0, 0),
        "nodes_invalid": (2, 0, 0),
        "match_without_uri": (1, 0, 0),
        "without_names": (1, 0, 0),
        "loaded": (1, 2, 1),
    }


def test_names_add_up_to_those_loaded(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    names = sum(r["names"] for r in Q.feed_load_audit(spark, folder).collect())
    assert names == Q.cpe_columns(spark, folder).count() > 0
