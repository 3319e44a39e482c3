"""Account groups against SQL over all pairs, and long chains of links."""

from __future__ import annotations

import numpy as np
import pytest

from glowgrid.operators import account_groups as A
from glowgrid.plans import accounts
from tests.duck import SQL_DIR, assert_same, connect


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_match_sql(spark, data_root, folder):
    base = str(data_root / folder)
    assert_same(accounts.shopper_account_groups(spark, base), connect(base), (SQL_DIR / "account_groups.sql").read_text())


def test_chain_over_faces_and_emails(spark):
    """Forty accounts, each near the next by face, and one more by email; made up for the test."""
    chain = [(f"c{i:02}", None if i else " Ann@x.example ", [0.5 * i] + [0.0] * 3) for i in range(40)]
    rows = [*chain, ("d1", "ann@X.example", None), ("d2", "", [-5.0] * 4), ("d3", " ", [-4.7] * 4), ("d4", None, None), (None, "ann@x.example", None)]
    customers = spark.createDataFrame([(c, e) for c, e, _ in rows], "customer_id string, email string")
    faces = spark.createDataFrame([(c, c, v, True, True) for c, _, v in rows],
                                  "embedding_id string, customer_id string, embedding array<float>, is_primary boolean, is_active boolean")
    got = {tuple(r) for r in A.account_groups(customers, faces, 0.55, 4).collect()}
    assert got == {(c, "c00", 41) for c, *_ in [*chain, ("d1",)]}


def test_pairs_near_the_limit_are_measured_directly():
    x = np.array([[0.0, 1e3]])
    y = np.array([[0.55, 1e3], [np.nextafter(0.55, 0), 1e3], [0.3, 1e3]])
    assert A._close(x, y, 0.55)[1].tolist() == [1, 2]
