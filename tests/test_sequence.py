"""Row numbers and ids do not depend on how the input is partitioned."""


from shelfwright.operators.sequence import with_sequence
from shelfwright.plans.catalog import clean_catalog
from shelfwright.sources.tables import read_game_docs


def test_sequence_is_dense_and_ordered(spark):
    # Shuffled keys with gaps, spread over several partitions.
    keys = [f"k{(i * 7919) % 1000:04d}" for i in range(1000)]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(7)
    rows = with_sequence(df, ["k"]).collect()
    by_key = sorted(rows, key=lambda r: r["k"])
    assert [r["seq"] for r in by_key] == list(range(1000))


def test_ids_same_for_any_partitioning(spark, tables):
    docs = read_game_docs(spark, tables)
    results = []
    for n in (1, 3, 16):
        clean = clean_catalog(docs.repartition(n))
        results.append(sorted(tuple(r) for r in clean.select("game_id", "publisher_id", "name").collect()))
    assert results[0] == results[1] == results[2]


def test_no_single_partition_window_over_rows(spark, tables):
    docs = read_game_docs(spark, tables)
    plan = clean_catalog(docs)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The only single-partition exchange allowed carries per-partition counts
    # (one row per partition), i.e. sits directly above an aggregate.
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate" in lines[i + 1], plan
