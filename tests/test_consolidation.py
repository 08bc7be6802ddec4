"""Tests for consolidating two sources when the OLTP invoice set is too large to broadcast."""

import pytest

from tests import samples
from tests.comparing import collect_sorted_rows
from tillstar.plans import consolidation


@pytest.mark.parametrize(("threshold", "most_joined"), [("500", 128), ("-1", 640)])
def test_invoice_join_is_pruned_to_source_overlap(
    spark, tmp_path, monkeypatch, threshold, most_joined
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    oltp_invoices = [3, *range(600, 630)]
    tables_dir = samples.write_tables(
        tmp_path,
        invoice_lines=[{"row_id": n, "invoiceno": str(n)} for n in range(640)],
        oltp_transactions=[{"invoice_no": str(n)} for n in oltp_invoices],
    )
    join_input_counts = []
    original_join = consolidation.lookup_unique

    def join_spy(df, *args):
        join_input_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(consolidation, "lookup_unique", join_spy)
    result_df = consolidation.consolidate_shop_sources(session, tables_dir)
    assert sorted(collect_sorted_rows(result_df, "invoice_no", "origin")) == sorted(
        (str(n), "oltp" if n in oltp_invoices else "sheet") for n in range(640)
    )
    assert join_input_counts == [most_joined]
