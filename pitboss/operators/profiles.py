"""Player profiles: the current dimension, its validity history and point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitboss.operators.ordered import Split, carry_last, drop_adjacent_copies, with_range

PROFILE_COLUMNS = [
    "player_id",
    "change_id",
    "updated_at",
    "loyalty_no",
    "full_name",
    "tier",
    "country",
    "email",
    "status",
]
_VERSION_ORDER = ["updated_at", "change_id"]


def trimmed(c: str):
    """Text without leading or trailing white space."""
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def merge_profiles(dimension: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Merge a batch of profile snapshots into the stored dimension.

    The dimension keeps, per player, the latest version by ``(updated_at,
    change_id)``, deleted ones included as tombstones, so that an older
    version applied later never resurrects or overwrites a newer one.  Players
    absent from ``changes`` keep their row unchanged.  Applying the same
    changes again, in any order or split into several batches, yields the same
    dimension.  One partially aggregated group-by on ``player_id``.
    """
    rows = changes.select(*PROFILE_COLUMNS, "is_deleted")
    if dimension is not None:
        rows = dimension.select(*PROFILE_COLUMNS, "is_deleted").unionByName(rows)
    others = [c for c in PROFILE_COLUMNS if c not in ("player_id", *_VERSION_ORDER)] + ["is_deleted"]
    latest = rows.groupBy("player_id").agg(F.max(F.struct(*_VERSION_ORDER, *others)).alias("v"))
    return latest.select("player_id", *[F.col(f"v.{c}").alias(c) for c in [*_VERSION_ORDER, *others]]).select(
        *PROFILE_COLUMNS, "is_deleted"
    )


def current_profiles(dimension: DataFrame) -> DataFrame:
    """Players whose latest version is not deleted, columns as stored."""
    return dimension.where(~F.col("is_deleted")).select(*PROFILE_COLUMNS)


def profile_history(updates: DataFrame) -> DataFrame:
    """One validity interval per version: from its ``updated_at`` to the next version's.

    Versions of a player are ordered by ``(updated_at, change_id)``; the last one
    is current and open-ended.  A player has a handful of versions, so a
    window per player is small.
    """
    once = updates.dropDuplicates()
    w = Window.partitionBy("player_id").orderBy(*_VERSION_ORDER)
    nxt = F.lead("updated_at").over(w)
    return once.select(
        "change_id",
        "player_id",
        F.col("updated_at").alias("valid_from"),
        nxt.alias("valid_to"),
        F.lead("change_id").over(w).isNull().alias("is_current"),
        "is_deleted",
        "tier",
    )


def tier_at_bet(
    wagers: DataFrame, updates: DataFrame, split: Split | None = None
) -> DataFrame:
    """Each carded wager with the player's profile version valid when it was placed.

    A backward as-of join keyed by player: versions and wagers are tagged into
    one feed ordered by ``(time, kind, change_id)``, versions before wagers at
    the same instant, and each wager carries the last version before it.  A
    deleted version, or none, gives null tier and change_id.  ``split`` ranges
    the micro-second time column for players with very many bets.
    """
    versions = updates.select(
        "player_id",
        F.unix_micros("updated_at").alias("t"),
        F.lit(0).alias("kind"),
        "change_id",
        F.struct("change_id", F.lower("tier").alias("tier"), "is_deleted").alias("version"),
        F.lit(None).cast("long").alias("wager_id"),
        F.lit(None).cast("timestamp").alias("placed_at"),
    )
    bets = (
        wagers.where(F.col("player_id").isNotNull())
        .select(
            "player_id",
            F.unix_micros("placed_at").alias("t"),
            F.lit(1).alias("kind"),
            F.lit(None).cast("long").alias("change_id"),
            F.lit(None).cast(versions.schema["version"].dataType).alias("version"),
            "wager_id",
            "placed_at",
        )
    )
    # repeated versions and wagers are dropped inside the window's own sort
    order = ["t", "kind", "change_id", "wager_id"]
    feed = with_range(versions.unionByName(bets), split)
    feed = drop_adjacent_copies(feed, ["player_id"], order, order, split)
    carried = carry_last(feed, ["player_id"], order, "version", "valid", split)
    live = ~F.coalesce(F.col("valid.is_deleted"), F.lit(True))
    return carried.where(F.col("kind") == 1).select(
        "wager_id",
        "player_id",
        "placed_at",
        F.when(live, F.col("valid.tier")).alias("tier"),
        F.when(live, F.col("valid.change_id")).alias("change_id"),
    )


def merge_into(spark, changes: DataFrame, folder: str) -> DataFrame:
    """Merge profile changes into the dimension stored under ``folder``.

    The dimension is kept as numbered versions (``v000001``, ``v000002``, ...);
    a merge reads the latest complete version, merges ``changes`` and writes
    the next one, so readers never see a half-written table.  Merging the
    same changes again writes a version with the same rows.  Returns the new
    version (tombstones included; see ``current_profiles``).
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = []
    if fs.exists(root):
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("v") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                done.append(name)
    latest = max(done) if done else None
    stored = spark.read.parquet(f"{folder}/{latest}") if latest else None
    nxt = f"v{(int(latest[1:]) + 1) if latest else 1:06d}"
    merge_profiles(stored, changes.dropDuplicates()).write.mode("overwrite").parquet(f"{folder}/{nxt}")
    return spark.read.parquet(f"{folder}/{nxt}")
