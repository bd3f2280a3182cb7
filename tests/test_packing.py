"""Packed bars give back every time and value exactly."""

from __future__ import annotations

from barforge.functions.packing import pack, unpack
from barforge.schema import VALUES

BARS = [
    (1_600_000_020_000_000, 1.08234, 1.08301, 1.08233, 1.083, 28.02),
    (-61_000_001, 382.183, None, 382.1, 382.265, None),
    (0, None, None, None, None, None),
    (253_402_300_740_000_000, 0.1 + 0.2, 1.0, 1.0, 1.0, 1.0),  # more digits than a price has
    (60_000_000, 1e12, -1e300, float("inf"), 5e-324, 21_474_836.47),
    (60_000_000, 0.0, -0.0, -1.5, 21474.83647, 1e10),
]


def test_packing_gives_back_every_bar(spark):
    bars = spark.createDataFrame(BARS, ["t", *VALUES], verifySchema=False)
    packed = bars.select(*pack())
    assert [repr(tuple(row)) for row in packed.select(*unpack()).collect()] == [repr(bar) for bar in BARS]
    assert [row["doubles"] is None for row in packed.collect()] == [True, True, True, False, False, False]


def test_packed_bars_take_less_room_on_their_way(spark, scratch):
    # Made-up prices that never repeat, in the digits in which prices are quoted.
    price = "round(1 + pmod(id * 7919, 99991) / 100000 + {} / 100000, 5)"
    prices = [f"{price.format(i)} as {c}" for i, c in enumerate(VALUES[:4])]
    bars = spark.range(50_000).selectExpr("id * 60000000 as t", *prices, "id % 997 / 100 as volume")
    sizes = []
    for name, rows in (("packed", bars.select(*pack())), ("plain", bars)):
        rows.coalesce(1).write.option("compression", "none").option("parquet.enable.dictionary", "false").parquet(f"{scratch}/{name}")
        sizes.append(spark.read.format("binaryFile").load(f"{scratch}/{name}/*.parquet").selectExpr("sum(length)").first()[0])
    assert sizes[0] < 0.8 * sizes[1]
