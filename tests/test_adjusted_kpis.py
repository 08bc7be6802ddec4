"""Tests for the join strategy used to exclude reversals from the KPI views."""

import re

from tests import samples
from tillstar.plans.adjusted_kpis import publish_adjusted_kpis


def test_small_exclusion_set_uses_broadcast_anti_joins(spark, tmp_path, capsys):
    lines = [{}, {"quantity": 90_000}, {"invoiceno": "C1", "quantity": -90_000}]
    publish_adjusted_kpis(
        spark, samples.write_tables(tmp_path, invoice_lines=lines)
    ).explain()
    anti_joins = re.findall(r"(\w+Join) .*LeftAnti", capsys.readouterr().out)
    assert anti_joins == ["BroadcastHashJoin"] * 5
