"""How work is dealt out: what is shuffled, and how many rows one task gets."""

from __future__ import annotations

from builders import landing, line

from barforge.operators import clean, grid
from barforge.session import deal
from barforge.sources import deliverables as store


def _bars(spark):
    lines = [line(1, i, f"2021-01-0{4 + i % 3} 00:{i:02d}:00", 1 + i, pair=p) for i in range(30) for p in ("EURUSD", "USDJPY")]
    lines = [(r[0] + (r[3] == "USDJPY"), *r[1:]) for r in lines]
    land = landing(spark, lines)
    return grid.materialise(clean.keyed_clean_bars(land.bar_extracts, land.extract_files, len(lines)))


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_tasks_follow_the_number_of_rows(spark):
    rows = spark.range(10)
    assert deal(rows, 7_000_001, "id").rdd.getNumPartitions() == 8
    assert deal(rows, 10, "id").rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_stored_bars_are_not_ordered_again(spark):
    """The windows over each day's bars run before the bars are stored."""
    assert "lead(t#" not in _plan(grid.traded_bars(_bars(spark)))


def test_filled_minutes_are_written_without_a_shuffle(spark, scratch):
    bars = _bars(spark)
    dataset = grid.build_dataset(bars, in_order=True)
    plan = _plan(dataset)
    assert plan.index("Generate explode(sequence") < plan.index("RepartitionByExpression" if "RepartitionByExpression" in plan else "Exchange")
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    store.write_dataset(dataset, scratch, in_order=True)
    assert spark.conf.get(setting) == before
    files = spark.read.text(f"{scratch}/source=*/side=*/pair=*/artifact=dataset", wholetext=True).collect()
    want = grid.build_dataset(bars).groupBy("pair").count().collect()
    assert len(files) == len(want) == 2
    for content, in files:
        times = [row.split(",")[0] for row in content.splitlines()[1:]]
        assert times == sorted(set(times)) and len(times) in {r["count"] for r in want}
