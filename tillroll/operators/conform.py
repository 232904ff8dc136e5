"""Geography crosswalks: both feeds' provinces, towns and districts on one set of ids.

The feeds code places with their own ids and spell names in their own case, so
places are matched by their upper-cased name path (exactly; blanks matter).  A
crosswalk has one row per feed and source id; rows share a conformed id exactly
when their name paths are equal.  A name first seen in either feed gets a new
id and later rows of the other feed reuse it.  A district name repeated in
another town is another district, since the whole path is compared.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import composite_key
from tillroll.operators.keys import assign_keys, max_key
from tillroll.schemas import Feed


@dataclass(frozen=True)
class PlaceLevel:
    name: str                     # province, town, district
    names: tuple[str, ...]        # feed name columns, outermost first
    ids: tuple[str, ...]          # feed id columns, outermost first
    only_with_id: bool            # provinces require a source id; towns and districts do not

    @property
    def id_col(self) -> str:
        return f"{self.name}_id"

    @property
    def src_id(self) -> str:
        return f"{self.name}_src_id"

    @property
    def src_name(self) -> str:
        return f"{self.name}_src_name"

    @property
    def conformed_name(self) -> str:
        return f"{self.name}_name"

    @property
    def parent_names(self) -> tuple[str, ...]:
        return tuple(f"{n}_src_name" for n in self.names[:-1])

    @property
    def match(self) -> tuple[str, ...]:
        """Columns whose equality means "the same place"."""
        return (*self.parent_names, self.conformed_name)


PROVINCE = PlaceLevel("province", ("province",), ("province_id",), True)
TOWN = PlaceLevel("town", ("province", "town"), ("province_id", "town_id"), False)
DISTRICT = PlaceLevel("district", ("province", "town", "district"), ("province_id", "town_id", "district_id"), False)
LEVELS = (PROVINCE, TOWN, DISTRICT)


def crosswalk_ddl(level: PlaceLevel) -> str:
    parents = "".join(f"{p} string, " for p in level.parent_names)
    return (
        f"{level.id_col} bigint, {level.conformed_name} string, {parents}{level.src_name} string, "
        f"{level.src_id} string, source_system string, source_entity string"
    )


def source_places(rows_by_feed: list[tuple[Feed, DataFrame]], level: PlaceLevel) -> DataFrame:
    """One row per (feed, source id) with the smallest raw spelling of its last part."""
    parts = []
    for feed, rows in rows_by_feed:
        src_id = F.col(level.ids[0]) if len(level.ids) == 1 else composite_key(*level.ids)
        picked = rows.where(F.col(level.ids[0]).isNotNull()) if level.only_with_id else rows
        variant = F.struct(
            F.col(level.names[-1]).isNull().alias("unnamed"),  # NULL would sort before every real spelling
            F.col(level.names[-1]).alias("raw"),
            *[F.upper(n).alias(p) for n, p in zip(level.names[:-1], level.parent_names)],
        )
        parts.append(
            picked.groupBy(
                F.lit(feed.source_system).alias("source_system"),
                F.lit(feed.source_entity).alias("source_entity"),
                src_id.alias(level.src_id),
            ).agg(F.min(variant).alias("_v"))
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.select(
        "source_system", "source_entity", level.src_id,
        *[F.col(f"_v.{p}").alias(p) for p in level.parent_names],
        F.col("_v.raw").alias(level.src_name),
        F.upper("_v.raw").alias(level.conformed_name),
    )


def _match_on(prefix: str, cols: tuple[str, ...]):
    """NULL-safe equality of ``cols`` with their ``prefix``-renamed copies."""
    cond = None
    for c in cols:
        eq = F.col(c).eqNullSafe(F.col(prefix + c))
        cond = eq if cond is None else cond & eq
    return cond


def name_paths(rows_by_feed: list[tuple[Feed, DataFrame]], level: PlaceLevel) -> DataFrame:
    """Every upper-cased name path of ``level`` seen in the rows (last part not NULL), per feed."""
    parts = []
    for feed, rows in rows_by_feed:
        parts.append(
            rows.where(F.col(level.names[-1]).isNotNull()).select(
                F.lit(feed.source_system).alias("source_system"),
                F.lit(feed.source_entity).alias("source_entity"),
                *[F.upper(n).alias(p) for n, p in zip(level.names[:-1], level.parent_names)],
                F.upper(level.names[-1]).alias(level.conformed_name),
            ).distinct()
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union


def conform_places(rows_by_feed: list[tuple[Feed, DataFrame]], existing: DataFrame, level: PlaceLevel) -> DataFrame:
    """New crosswalk rows for source ids not yet in ``existing``, with conformed ids.

    A name path already in the crosswalk keeps its id; new paths are numbered
    after the highest id in use.  Name paths that no source id carries as its
    chosen spelling (another spelling of the same id, or a name delivered
    without an id) are recorded as rows without a source id, so every place a
    feed names has a conformed id.  The dictionary of known paths is one row per
    place, so the lookups are joins on small tables that AQE broadcasts once it
    has measured them.
    """
    places = source_places(rows_by_feed, level)
    seen = existing.where(F.col(level.src_id).isNotNull()).select(
        F.col("source_entity").alias("_se"), F.col(level.src_id).alias("_sid"))
    new = places.join(seen, (F.col("source_entity") == F.col("_se")) & (F.col(level.src_id) == F.col("_sid")), "left_anti")
    covered = existing.select(*level.match).unionByName(places.select(*level.match)).distinct()
    covered = covered.select(*[F.col(c).alias("_c_" + c) for c in level.match])
    unnamed = name_paths(rows_by_feed, level).join(covered, _match_on("_c_", level.match), "left_anti")
    unnamed = unnamed.dropDuplicates(list(level.match)).select(
        "source_system", "source_entity", F.lit(None).cast("string").alias(level.src_id),
        *level.parent_names, F.lit(None).cast("string").alias(level.src_name), level.conformed_name)
    new = new.unionByName(unnamed)
    known = existing.groupBy(*level.match).agg(F.min(level.id_col).alias("_known_id"))
    known = known.select(*[F.col(c).alias("_k_" + c) for c in level.match], "_known_id")
    matched = new.join(known, _match_on("_k_", level.match), "left").drop(*["_k_" + c for c in level.match])
    fresh_names = matched.where(F.col("_known_id").isNull()).select(*level.match).distinct()
    numbered = assign_keys(fresh_names, "_new_id", max_key(existing, level.id_col), list(level.match))
    numbered = numbered.select(*[F.col(c).alias("_n_" + c) for c in level.match], "_new_id")
    resolved = matched.join(numbered, _match_on("_n_", level.match), "left")
    return resolved.withColumn(level.id_col, F.coalesce("_known_id", "_new_id")).select(*existing.columns)
