"""Change-feed merge and snapshot against their reference SQL and by replay."""

from datetime import datetime, timezone

import pytest
from conftest import check_against_sql

from creditlens.operators.changes import apply_changes
from creditlens.plans import changes as C


@pytest.mark.parametrize("data", ["sf001"])
def test_merge_and_snapshot(spark, request, data, out_dir):
    d = request.getfixturevalue(data)
    check_against_sql(C.merge_loan_changes(spark, d, out_dir=out_dir), d, C.MERGE_LOAN_CHANGES_SQL)
    check_against_sql(C.loan_snapshot_as_of(spark, d), d, C.LOAN_SNAPSHOT_AS_OF_SQL)


def test_late_snapshot_equals_merge(spark, sf001):
    late = datetime(2030, 1, 1, tzinfo=timezone.utc)
    a = C.loan_snapshot_as_of(spark, sf001, as_of=late)
    b = C.merged_loans(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _replay(base, changes):
    """Brute force: apply changes one by one in (changed_at, change_id) order."""
    state = {r[0]: (r[1], None) for r in base}
    seen = set()
    uniq = []
    for c in changes:
        if c[0] not in seen:
            seen.add(c[0])
            uniq.append(c)
    for cid, loan, op, ts, val in sorted(uniq, key=lambda c: (c[3], c[0])):
        if op == "delete":
            state.pop(loan, None)
        elif op in ("insert", "update"):
            state[loan] = (val, cid)
    return sorted((k, v[0], v[1]) for k, v in state.items())


def test_apply_changes_matches_replay(spark):
    def t(day):
        return datetime(2021, 7, day, tzinfo=timezone.utc)

    base = [(1, 10.0), (2, 20.0), (3, 30.0)]
    # made-up feed: a repeated change id, a tie on time, delete then re-insert,
    # an unknown op and an insert of a new loan
    changes = [(100, 1, "update", t(2), 11.0), (100, 1, "update", t(2), 11.0),
               (101, 2, "delete", t(3), None), (102, 2, "insert", t(4), 22.0),
               (103, 3, "update", t(5), 33.0), (104, 3, "update", t(5), 34.0),
               (105, 1, "merge", t(9), 99.0), (106, 4, "insert", t(1), 40.0),
               (107, 1, "delete", t(1), None)]
    b = spark.createDataFrame(base, "loan_id BIGINT, v DOUBLE")
    c = spark.createDataFrame(changes, "change_id BIGINT, loan_id BIGINT, op STRING, "
                                       "changed_at TIMESTAMP, v DOUBLE")
    got = sorted(tuple(r) for r in apply_changes(b, c, ["v"]).collect())
    assert got == _replay(base, changes)
