"""The stored warehouse against the jobs it is built from."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from martflow.operators import metrics as M
from martflow.plans import rebuild as R
from martflow.plans import logs, sales, warehouse


def test_rebuild_holds_whole_tables_and_replaces_them_at_once(spark, odd_dir, tmp_path, monkeypatch):
    folder = str(tmp_path)
    R.rebuild(spark, odd_dir, folder)
    first = {tuple(r) for r in R.parts(spark, folder).collect()}
    for name, (job, day) in R.TABLES.items():
        want, found = job(spark, odd_dir), R.stored(spark, folder, name)
        assert Counter(found.select(*want.columns).collect()) == Counter(want.collect())
        own = {part: (n, amount) for table, part, n, amount in first if table == name}
        assert sum(n for n, _ in own.values()) == want.count() and ("all" in own) == (day is None)
        if name in R.PAID:
            assert sum(a for _, a in own.values()) == want.agg(M.amount_sum(R.PAID[name])).first()[0]
        else:
            assert {a for _, a in own.values()} == {None}
    summary = sales.daily_summary(spark, odd_dir)
    assert set(R.stored(spark, folder, "daily_summary").collect()) == set(summary.collect()) and summary.count() == 90
    assert R.stored(spark, folder, "ods").where("topic = 'ods_order_info'").count() > 0
    assert R.stored(spark, folder, "log_rejects").count() > 0

    def failing(*_):
        raise RuntimeError("stopped half way")

    with monkeypatch.context() as patch:
        patch.setitem(R.TABLES, "sku_dimension", (failing, None))
        with pytest.raises(RuntimeError):
            R.rebuild(spark, odd_dir, folder)
    newest = R.stored(spark, folder, "app_log_archive").select(F.input_file_name()).first()[0]
    R.rebuild(spark, odd_dir, folder)
    assert {tuple(r) for r in R.parts(spark, folder).collect()} == first
    assert R.stored(spark, folder, "app_log_archive").select(F.input_file_name()).first()[0] != newest


def test_each_payload_is_parsed_once(spark, sf001, capsys):
    for job in (logs.log_rejects, logs.daily_active_devices, warehouse.maxwell_ods_router):
        job(spark, sf001).explain(True)
        plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
        assert plan.count("parseJson") == (2 if job is warehouse.maxwell_ods_router else 1)  # the router reads two feeds
