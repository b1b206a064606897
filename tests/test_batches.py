"""Mini-batches hold every sequence once, in shards that stay small, and panel counts build the panel once."""

from __future__ import annotations

from collections import defaultdict

from decoupling.operators import dataset
from decoupling.plans import inputs


def _dealt(df):
    """Sequences by shard and batch, in order."""
    found = defaultdict(list)
    for row in sorted(df.collect(), key=lambda r: (r.shard, r.position)):
        found[row.shard, row.batch].append((row.symbol, row.end_date))
    return found


def test_shards_grow_with_the_sequences(spark, monkeypatch):
    seqs = spark.createDataFrame([(f"S{k % 7}", k) for k in range(3000)], "symbol string, end_date int")
    assert len({shard for shard, _ in _dealt(dataset.assign_batches(seqs))}) == dataset.LEAST_SHARDS
    monkeypatch.setattr(dataset, "SHARD_ROWS", 100)
    batches, later = (_dealt(dataset.assign_batches(seqs, epoch=epoch)) for epoch in (0, 1))
    assert len({shard for shard, _ in batches}) == 30
    assert sorted(s for batch in batches.values() for s in batch) == sorted(map(tuple, seqs.collect()))
    last = {shard: max(b for s, b in batches if s == shard) for shard, _ in batches}
    assert all(len(batch) == 32 or b == last[shard] and len(batch) < 32 for (shard, b), batch in batches.items())
    assert batches != later and {s: sum(len(v) for (t, _), v in batches.items() if t == s) for s in last} == {s: sum(len(v) for (t, _), v in later.items() if t == s) for s in last}


def test_batches_in_order_without_shuffling(spark):
    seqs = spark.createDataFrame([(f"S{k % 3}", k) for k in range(100)], "symbol string, end_date int")
    batches = _dealt(dataset.assign_batches(seqs, shards=1, shuffle=False))
    assert [s for key in sorted(batches) for s in batches[key]] == sorted(map(tuple, seqs.collect()))


def _panels_built(df):
    """How often the plan fills in a panel's missing days."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("Generate explode(sequence(")
