"""Operators on wide-column cells and their mutation log.

A cell is identified by ``table_name, row_key, family, qualifier`` compared
exactly.  Versions are ordered by time, then by whether they are a mutation
(a mutation beats a stored cell at the same time), then by ``put_id``.  The
winner per cell is picked with ``max_by`` inside a hash aggregation, which
combines map-side, so a hot cell (one row key takes an eighth of all
mutations) is reduced before the shuffle and never sorted as a whole.
Because the winner is a maximum, the result does not depend on arrival order,
and re-applying the same mutations changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.functions.events import utc_day
from clickrank.operators.sessions import consecutive_pairs
from clickrank.session import checkpoint_dir

CELL_KEY = ("table_name", "row_key", "family", "qualifier")
DELETE = "delete"


def keyed_upsert(rows: DataFrame, keys, seq: str, values) -> DataFrame:
    """One row per key holding the ``values`` of its row with the largest ``seq`` (a later put wins).

    ``seq`` must order the writes to a key (a sequence number, or a struct of
    time and tie-breakers).  The winner is taken with ``max_by`` inside a hash
    aggregation, so it is combined map-side and does not depend on row order.
    """
    keys, values = list(keys), list(values)
    winner = F.max_by(F.struct(*values), F.col(seq))
    return rows.groupBy(*keys).agg(winner.alias("_w")).select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values])


def versions_from_store(cells: DataFrame) -> DataFrame:
    """Stored cells as versions: time ``version_time``, not a mutation, no put id."""
    return cells.select(*CELL_KEY, F.lit("put").alias("op"), "value",
                        F.col("version_time").alias("ts"), F.lit(0).alias("is_mutation"),
                        F.lit(None).cast("long").alias("put_id"))


def versions_from_puts(puts: DataFrame) -> DataFrame:
    """Mutations as versions: time ``written_at``, ranked above stored cells at equal time."""
    return puts.select(*CELL_KEY, "op", "value", F.col("written_at").alias("ts"),
                       F.lit(1).alias("is_mutation"), "put_id")


def latest_versions(versions: DataFrame) -> DataFrame:
    """The winning version per cell (deletes included, as tombstones)."""
    ordered = versions.withColumn("_order", F.struct("ts", "is_mutation", F.coalesce("put_id", F.lit(-(2 ** 63)))))
    return keyed_upsert(ordered, CELL_KEY, "_order", ["op", "value", "ts", "is_mutation", "put_id"])


def live_cells(latest: DataFrame) -> DataFrame:
    """Drop cells whose winning version is a delete."""
    return latest.where(F.col("op") != F.lit(DELETE))


def upsert_latest(puts: DataFrame) -> DataFrame:
    """Current value of every cell from a mutation log alone (last write wins, deletes remove)."""
    latest = live_cells(latest_versions(versions_from_puts(puts)))
    return latest.select(*CELL_KEY, "value", F.col("ts").alias("written_at"), "put_id")


def merge_store(store_cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Store contents after applying the whole mutation log to the stored cells."""
    versions = versions_from_store(store_cells).unionByName(versions_from_puts(puts))
    return live_cells(latest_versions(versions)).select(*CELL_KEY, "value")


def cell_history(versions: DataFrame) -> DataFrame:
    """``cell key, valid_from, valid_to, value``: the stretches of time in which a cell held one value.

    Of several changes at one time only the winner counts, and a change to the value already held is none.
    ``valid_to`` is null while a value lasts.  Neighbouring changes are paired by day, so the history of a
    cell that changes all the time is not sorted in one task.
    """
    checkpoint_dir(versions.sparkSession)
    value = F.struct((F.col("op") != F.lit(DELETE)).alias("present"), F.when(F.col("op") != F.lit(DELETE), F.col("value")).alias("value"))
    states = (versions.groupBy(F.struct(*CELL_KEY).alias("cell"), "ts").agg(F.max_by(value, F.struct("is_mutation", "put_id")).alias("state"))
              .select("cell", F.struct("ts", "state").alias("at")).checkpoint())

    def pairs(rows: DataFrame) -> DataFrame:
        return consecutive_pairs(rows, "cell", F.col("at.ts"), F.col("at"), utc_day("at.ts"))

    changed = pairs(states).where(F.col("from_value.state") != F.col("to_value.state")).select("cell", F.col("to_value").alias("at"))
    changes = changed.union(states.groupBy("cell").agg(F.min("at"))).checkpoint()
    ended = pairs(changes).select("cell", F.col("from_value").alias("at"), F.col("to_value.ts").alias("valid_to"))
    lasting = changes.groupBy("cell").agg(F.max("at").alias("at")).withColumn("valid_to", F.lit(None).cast("timestamp"))
    return (ended.union(lasting).where("at.state.present")
            .select("cell.*", F.col("at.ts").alias("valid_from"), "valid_to", F.col("at.state.value").alias("value")))


def cells_to_rows(cells: DataFrame, key_pattern: str, qualifiers: dict[str, str],
                  integer_qualifiers: tuple[str, ...] = ()) -> DataFrame:
    """Pivot cells back to one row per row key.

    One row per row key matching ``key_pattern`` (a regular expression with one
    group captured as ``key_number``) that has any cell.  ``qualifiers`` maps qualifier -> output
    column; those in ``integer_qualifiers`` become ``bigint`` when the text is an
    optional minus sign and digits, else null.  Other qualifiers are ignored.
    """
    keyed = cells.where(F.col("row_key").rlike(key_pattern))
    aggs = []
    for qualifier, name in qualifiers.items():
        value = F.max(F.when(F.col("qualifier") == F.lit(qualifier), F.col("value")))
        if qualifier in integer_qualifiers:
            value = F.when(value.rlike(r"^-?[0-9]+\z"), value.try_cast("bigint"))
        aggs.append(value.alias(name))
    return (keyed.groupBy("row_key").agg(*aggs)
            .withColumn("key_number", F.regexp_extract("row_key", key_pattern, 1).try_cast("bigint")))


def diff_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    """Cells whose value would change: ``row_key, family, qualifier, old_value, new_value, change``."""
    key = ["row_key", "family", "qualifier"]
    o = old.select(*key, F.col("value").alias("old_value")).distinct()
    n = new.select(*key, F.col("value").alias("new_value"))
    joined = o.join(n, key, "full_outer")
    change = (F.when(F.col("old_value").isNull(), F.lit("added"))
              .when(F.col("new_value").isNull(), F.lit("removed"))
              .otherwise(F.lit("changed")))
    return (joined.where(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select(*key, "old_value", "new_value", change.alias("change")))
