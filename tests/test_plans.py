"""Plan shape: pruned scans, no null-aware anti joins, the walk computed once."""

from cpelens.plans import queries as Q


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_membership_tests_are_plain_anti_joins(spark, sf_small):
    p = plan(Q.cve_names_not_in_dict(spark, sf_small))
    assert "LeftAnti" in p
    assert "NestedLoopJoin" not in p  # what a null-aware NOT IN would plan


def test_dictionary_scan_reads_only_needed_columns(spark, sf_small):
    p = Q.dict_count_by_part(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in p.splitlines() if "FileScan parquet" in line]
    assert scans and all("titles" not in s and "references" not in s for s in scans)


def test_walk_runs_once_per_row(spark, sf_small):
    p = plan(Q.N.feed_names(Q._items(spark, sf_small)))
    assert p.count("aggregate(sequence(") <= 1
