"""Latest landed row per key.

``row_number() == 1`` over a key window lets Spark plan a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most one
row per key: a hot key costs one row per task in the exchange, not all its
versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silvertide.context import SYNCED
from silvertide.functions.timestamps import to_timestamp_ntz

TIE_DATE = "LAST_MODIFIED_DATE"


def tie_break_order(df: DataFrame, keys: Sequence[str], order_col: str = SYNCED,
                    tie_date: str | None = TIE_DATE, descending: bool = True) -> list[Column]:
    """Ordering for 'latest': greatest ``order_col``, then the greater parsed
    modification date, then every other column in table order, each
    descending with NULLs last. Exact copies tie and collapse to one row.

    With ``descending=False`` the exact reverse order is returned, so the
    latest row comes last."""
    used = {k.upper() for k in keys} | {order_col.upper()}
    exprs = [F.col(order_col)]
    names = df.schema.fieldNames()
    has_tie_date = tie_date is not None and tie_date in names
    if has_tie_date:
        exprs.append(to_timestamp_ntz(df, tie_date))
        used.add(tie_date.upper())
    exprs += [F.col(n) for n in names if n.upper() not in used]
    if has_tie_date:
        exprs.append(F.col(tie_date))
    if descending:
        return [exprs[0].desc_nulls_first()] + [e.desc_nulls_last() for e in exprs[1:]]
    return [exprs[0].asc_nulls_last()] + [e.asc_nulls_first() for e in exprs[1:]]


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str = SYNCED,
                   tie_date: str | None = TIE_DATE, ties: bool = True) -> DataFrame:
    """Keep one row per key (NULL keys form one group): the latest by ``order_col``.

    Where rows equal in key and ``order_col`` are known to be copies, ``ties=False``
    saves comparing their other columns."""
    order = tie_break_order(df, keys, order_col, tie_date) if ties else [F.col(order_col).desc_nulls_first()]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
