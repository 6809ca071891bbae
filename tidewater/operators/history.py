"""Each record beside the record just before it within its group, in a given order.

The usual way, ``lag`` over a window partitioned by the group key, sends every
row of a group to one task; a group holding a third of all rows would then be
sorted by a single task. Here rows are first numbered exactly within their group
by ``number_within_groups`` (which spreads a hot group over many range slices),
and the previous row is found with an equi-join on (group key, position - 1).
That join is hash partitioned on the position as well, so a hot group is spread
over every task of the join instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.duplicates import number_within_groups


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    position: str = "position",
    prefix: str = "previous_",
    following: Sequence[str] = (),
    small_groups: bool = False,
) -> DataFrame:
    """Add each row's ``position`` (1..n) within its group of ``keys`` and the ``carry`` columns of the row before it.

    Columns named in ``following`` are added from the row after it, as ``next_`` columns.

    ``order`` names the columns that order a group, ascending with NULLs first;
    it should make the order total, or tied rows take consecutive positions in an
    arbitrary order. The first row of a group has NULL ``prefix + c`` columns. A
    row with a NULL in any key belongs to no group: its position and previous
    columns are NULL.

    With ``small_groups`` the caller vouches that no group grows with the data. The rows
    beside each row are then taken from the window that numbers them, without a join.
    """
    keys, carry = list(keys), list(carry)
    numbered = number_within_groups(df, keys, order, out=position, small_groups=small_groups)
    has_group = F.lit(True)
    for k in keys:
        has_group = has_group & F.col(k).isNotNull()
    if small_groups:
        in_order = Window.partitionBy(*keys).orderBy(*order)
        beside = {prefix + c: F.lag(c).over(in_order) for c in carry} | {f"next_{c}": F.lead(c).over(in_order) for c in following}
        return numbered.select(
            *df.columns, *[F.when(has_group, c).alias(name) for name, c in ({position: F.col(position)} | beside).items()]
        )
    numbered = numbered.withColumn(position, F.when(has_group, F.col(position)))
    before = numbered.where(has_group).select(
        *keys, (F.col(position) + 1).alias(position), *[F.col(c).alias(prefix + c) for c in carry]
    )
    # plain equality: rows without a group never find a neighbour
    linked = numbered.join(before, [*keys, position], "left")
    if following:
        after = numbered.where(has_group).select(
            *keys, (F.col(position) - 1).alias(position), *[F.col(c).alias(f"next_{c}") for c in following]
        )
        linked = linked.join(after, [*keys, position], "left")
    return linked.select(*df.columns, position, *[prefix + c for c in carry], *[f"next_{c}" for c in following])
