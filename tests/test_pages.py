import random
import re

import pytest

from tessera.plans import business
from tests.oracle import assert_same, duck


def test_customer_rfm(spark, base):
    assert_same(business.customer_rfm(spark, base), business.CUSTOMER_RFM_SQL, base)


def test_name_permutation_keeps_multiset(spark, base):
    a = business.employee_name_permute(spark, base).toPandas().sort_values("employee_id").reset_index(drop=True)
    b = business.employee_name_permute(spark, base).toPandas().sort_values("employee_id").reset_index(drop=True)
    raw = duck("SELECT * FROM employees ORDER BY employee_id", base).reset_index(drop=True)
    assert a.equals(b)
    assert sorted(a.family_name) == sorted(raw.family_name)
    for c in ("employee_id", "first_name", "gender"):
        assert list(a[c]) == list(raw[c])
