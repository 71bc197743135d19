"""Global ordering without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here a range-partitioned sort over all sort columns spreads the rows, also
those that share the leading key. The sorted rows are stored with their task
and place in it, and each task's rows start after the totals of the earlier
tasks. Only one row per task is ever brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stored

_PLACE, _PART = "__place", "__part"


def _placed(df: DataFrame, order_by: list[Column]) -> DataFrame:
    """``df`` sorted and stored, with the task that sorted each row and a number that rises within the task.

    The upper bits of ``monotonically_increasing_id`` are the task, the lower 33 the row's position in it.
    """
    placed = stored(df.orderBy(*order_by).withColumn(_PLACE, F.monotonically_increasing_id()))
    return placed.withColumns({_PART: F.shiftright(_PLACE, 33),
                               _PLACE: F.col(_PLACE).bitwiseAND(F.lit((1 << 33) - 1))})


def _with_earlier(placed: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Add the totals of all earlier tasks; there is one row per task, so a broadcast is bounded."""
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(_PART).agg(*[F.sum(v).alias(k) for k, v in sums.items()])
    before = totals.select(_PART, *[F.coalesce(F.sum(k).over(earlier), F.lit(0)).alias(k) for k in sums])
    return placed.join(F.broadcast(before), _PART)


def global_row_number(df: DataFrame, order_by: list[Column], name: str = "row_number") -> DataFrame:
    """Add a consecutive 1-based ``name`` column in ``order_by`` order."""
    numbered = _with_earlier(_placed(df, order_by), {"__before": F.lit(1)})
    return (numbered.withColumn(name, (F.col("__before") + F.col(_PLACE) + 1).cast("long"))
            .drop(_PART, _PLACE, "__before"))


def running_totals(df: DataFrame, order_by: list[Column], sums: dict[str, Column]) -> DataFrame:
    """Add inclusive running sums of ``sums`` in ``order_by`` order."""
    placed = _placed(df.withColumns({f"__v_{k}": v for k, v in sums.items()}), order_by)
    out = _with_earlier(placed, {f"__before_{k}": F.col(f"__v_{k}") for k in sums})
    upto = Window.partitionBy(_PART).orderBy(_PLACE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = out.withColumns({k: F.col(f"__before_{k}") + F.sum(f"__v_{k}").over(upto) for k in sums})
    return out.drop(_PART, _PLACE, *[f"__v_{k}" for k in sums], *[f"__before_{k}" for k in sums])


def dealt_evenly(df: DataFrame, rows: int, *keys: str, least: int = 10_000, most: int = 60_000) -> DataFrame:
    """``df`` dealt out by ``keys`` to equally loaded tasks, for work that costs much more than reading the rows.

    ``rows`` is the size of ``df``, at least roughly. Every core gets a task as soon as each has ``least`` rows, and
    no task gets many more than ``most``. Tasks hold their rows in the order of ``keys``, so seeded fits repeat.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks = min(cores, -(-rows // least)) if rows <= cores * most else cores * -(-rows // (cores * most))
    return df.repartition(max(1, tasks), *keys).sortWithinPartitions(*keys)
