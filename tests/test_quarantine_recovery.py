"""Recovering set-aside rows adds each once, also after a stop, and leaves everything else alone."""

from __future__ import annotations

import pytest

from eventyard.plans import recovery
from eventyard.sources.warehouse import Warehouse
from tests.helpers import duck, normalized


def state(spark, root):
    """Keys of all facts, and places of all set-aside rows."""
    wh = Warehouse(spark, root)
    facts = sorted((r.id, r.batch_date) for r in wh.read_facts().collect())
    return facts, {(r.file_name, r.pos) for r in recovery._set_aside(wh).where("reason is not null").collect()}


@pytest.mark.parametrize("stopped", [None, "append", "write_partitions"])
def test_rows_are_recovered_once(spark, odd_dir, scratch, monkeypatch, stopped):
    expected = duck(odd_dir).execute(recovery.RELOAD_QUARANTINED_ROWS_SQL).fetchall()
    assert expected
    if stopped:
        with monkeypatch.context() as m:
            whole = getattr(Warehouse, stopped)

            def stops(df, path, *columns):
                if Warehouse(spark, scratch).exists(f"{scratch}/recoveries") and "/staging/" not in path:
                    raise KeyboardInterrupt
                whole(df, path, *columns)

            m.setattr(Warehouse, stopped, staticmethod(stops))
            with pytest.raises(KeyboardInterrupt):
                recovery.reload_quarantined_rows(spark, odd_dir, scratch)
        assert recovery.reload_quarantined_rows(spark, odd_dir, scratch).count() == 0  # the stopped run is finished first
    else:
        assert normalized(recovery.reload_quarantined_rows(spark, odd_dir, scratch).collect()) == normalized(expected)
    facts, set_aside = state(spark, scratch)
    events = duck(odd_dir)
    old = events.execute(recovery.with_facts("SELECT id, batch_date FROM facts")).fetchall()
    assert facts == sorted(old + [r[:2] for r in expected])
    bad = events.execute(recovery.with_facts("SELECT DISTINCT file_name, pos FROM checked c WHERE NOT EXISTS (SELECT 1 FROM loadable l WHERE l.file_name = c.file_name AND l.pos = c.pos)")).fetchall()
    assert set_aside < set(bad) and len(set_aside) == len(bad) - len(expected)
    assert recovery.reload_quarantined_rows(spark, odd_dir, scratch).count() == 0 and state(spark, scratch) == (facts, set_aside)
