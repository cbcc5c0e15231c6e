"""Incremental table updates whose cost scales with the changes rather than the table size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillbook.operators.joins import join_null_safe
from tillbook.operators.ordered import latest
from tillbook.sources.stored import Store, StoredTable

BATCH = "batch"

_TIER = "tier"
_SETTLED, _RECENT = 0, 1
_MAX_RECENT_WRITES = 50


def get_affected_partitions(table: StoredTable, rows: DataFrame) -> list[int | None]:
    """Return the distinct values of `table`'s partition column in `rows`."""
    return [row[0] for row in rows.select(table.partition_by).distinct().collect()]


class ChangeLog:
    """A merge-on-read table with one row per key, where each batch appends only its changes.

    Reads merge the recent (delta) tier into the settled (base) tier. By default the row from the
    latest batch is kept; a custom `merge_fn` can, for example, sum rows instead. The table is fully
    compacted only when recent rows outnumber settled rows, which limits amortized write
    amplification to about 3x.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        template: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._keys, self._columns = keys, template.columns
        self._fold = merge_fn or (lambda rows: latest(rows, keys, [BATCH]))
        self._table = store.table(name, _TIER)
        self._table.create_if_missing(
            self._in_tier(_with_batch_id(template, 0), _SETTLED).schema
        )

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Apply materialized `changes` (one row per key), unless the batch was already applied."""
        state = {
            BATCH: -1,
            "settled": 0,
            "recent": 0,
            "writes": 0,
        } | self._table.notes()
        change_count = changes.count() if batch_id > state[BATCH] else 0
        if not change_count:
            return
        rows = _with_batch_id(changes, batch_id)
        state |= {
            BATCH: batch_id,
            "recent": state["recent"] + change_count,
            "writes": state["writes"] + 1,
        }
        if state["recent"] > state["settled"]:
            if state["settled"]:
                rows = self._fold(rows.unionByName(self._table.read().drop(_TIER)))
            state |= {
                "settled": state["settled"] + state["recent"],
                "recent": 0,
                "writes": 0,
            }
            settled = self._table.replace(self._in_tier(rows, _SETTLED), notes=state)
            self._table.note(state | {"settled": settled.count()})
        elif state["writes"] > _MAX_RECENT_WRITES:
            recent = self._in_tier(
                self._fold(rows.unionByName(self._tier(_RECENT))), _RECENT
            )
            self._table.replace_partitions(recent, [_RECENT], state | {"writes": 1})
        else:
            self._table.append(self._in_tier(rows, _RECENT), state)

    def read(self) -> DataFrame:
        """Return the current rows, merging only the keys that have recent changes."""
        rows = self._table.read()
        settled, recent = (
            rows.filter(col(_TIER) == tier) for tier in (_SETTLED, _RECENT)
        )
        changed = join_null_safe(settled, recent, self._keys, "left_semi").union(recent)
        unchanged = join_null_safe(settled, recent, self._keys, "left_anti")
        return unchanged.select(self._columns).union(
            self._fold(changed).select(self._columns)
        )

    def _tier(self, tier: int) -> DataFrame:
        return self._table.read([tier]).drop(_TIER)

    def _in_tier(self, rows: DataFrame, tier: int) -> DataFrame:
        return rows.select(*self._columns, BATCH, lit(tier).alias(_TIER))


def _with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn(BATCH, lit(batch_id).cast("long"))
