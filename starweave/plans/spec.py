"""Declarative star models and the generic ``normalize`` that builds them.

A model names the grain of the fact, the natural-key and generated-key dimensions, an optional
activity status and an optional derived event time. ``normalize`` turns any flat DataFrame into
the model's tables using only built-in DataFrame operations. Dimensions are numbered once and
written to the shared checkpoint folder, so the fact, the audits and the published files all see
the same surrogate ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.parse import read_timestamp
from starweave.functions.rows import all_present
from starweave.operators.keys import dense_key
from starweave.operators.dedup import first_row_per_key
from starweave.operators.dimensions import natural_dimension, surrogate_dimension
from starweave.operators.facts import Lookup, lookup_ids
from starweave.operators.status import DEFAULT_CUTOFF, activity_status


@dataclass(frozen=True)
class Status:
    """Activity status of a natural-key dimension's entity from its latest event time."""

    name: str
    last_name: str = "last_visit"
    cutoff: str = DEFAULT_CUTOFF
    labels: tuple[str, str] = ("Inactive", "Active")


@dataclass(frozen=True)
class NaturalDimension:
    """A dimension keyed by an id already in the source."""

    table: str
    key: str
    attributes: tuple[str, ...]
    drop_null_key: bool = False
    status: Status | None = None


@dataclass(frozen=True)
class GeneratedDimension:
    """A dimension keyed by a generated dense id over a multi-column business key."""

    table: str
    id_name: str
    business_key: tuple[str, ...]
    order_by: tuple[str, ...] | None = None


@dataclass(frozen=True)
class EventTime:
    """The model's event time: source text read by the lenient (or strict) reader, or, with
    ``parse=False``, a source column that already is a timestamp."""

    name: str
    source: str
    strict: bool = False
    parse: bool = True


@dataclass(frozen=True)
class StarModel:
    """A whole model: dimensions, a fact at ``grain`` and its output columns in order."""

    fact_table: str
    grain: str
    natural: tuple[NaturalDimension, ...]
    generated: tuple[GeneratedDimension, ...]
    fact_columns: tuple[str, ...]
    event_time: EventTime | None = None
    arrival: str | None = None

    @property
    def table_names(self) -> tuple[str, ...]:
        return tuple(d.table for d in self.natural) + tuple(d.table for d in self.generated) + (self.fact_table,)


@dataclass
class Star:
    """The tables built from one input: ``tables[name]`` and the member count of generated ones."""

    model: StarModel
    tables: dict[str, DataFrame] = field(default_factory=dict)
    members: dict[str, int] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def lookups(self) -> list[Lookup]:
        return [Lookup(self.tables[d.table], d.business_key, d.id_name, self.members[d.table])
                for d in self.model.generated]


def with_event_time(df: DataFrame, model: StarModel) -> DataFrame:
    """Add the model's derived event time column to the flat source."""
    et = model.event_time
    if et is None or et.name in df.columns:
        return df
    value = read_timestamp(et.source, strict=et.strict) if et.parse else F.col(et.source)
    return df.withColumn(et.name, value)


def build_natural(source: DataFrame, model: StarModel, dim: NaturalDimension, few_repeats: bool = False) -> DataFrame:
    """Build one natural-key dimension, with its status column when the model asks for one.

    ``few_repeats`` says that most of its keys have one row in the source."""
    arrival = model.arrival if model.arrival in source.columns else None
    table = natural_dimension(source, dim.key, dim.attributes, dim.drop_null_key, arrival, few_repeats)
    if dim.status is None:
        return table
    timed = with_event_time(source, model)
    status = activity_status(timed, dim.key, model.event_time.name, dim.status.cutoff,
                             dim.status.last_name, dim.status.name, dim.status.labels)
    return table.join(status.select(dim.key, dim.status.name), dim.key, "left") \
                .select(dim.key, *dim.attributes, dim.status.name)


def build_generated(source: DataFrame, dim: GeneratedDimension, partitions: int | None = None):
    """Build one generated-key dimension; returns its numbered table and member count."""
    return surrogate_dimension(source, dim.business_key, dim.id_name, dim.order_by, partitions)


def number_generated(source: DataFrame, dims: Sequence[GeneratedDimension], members: dict,
                     partitions: int | None = None) -> dict[str, DataFrame]:
    """Number every generated-key dimension in one pass: one distinct, one range shuffle, one
    checkpoint and one count job for all of them. Each dimension's key columns are laid out in its
    own order (``order_by`` first), so one sort serves all; ids restart at 1 per dimension.
    ``members`` receives each dimension's member count."""
    if not dims:
        return {}
    width = max(len(d.business_key) for d in dims)
    union = _tagged_members(source, dims, width)
    numbered = dense_key(union, [f"_k{i}" for i in range(width)], "_id", partitions, group="_dim")
    out = {}
    for d in dims:
        ordered = list(d.order_by or ()) + [c for c in d.business_key if c not in (d.order_by or ())]
        t = numbered.table.where(F.col("_dim") == F.lit(d.table))
        t = t.select(F.col("_id").alias(d.id_name), *[F.col(f"_k{i}").alias(c) for i, c in enumerate(ordered)])
        out[d.table] = t.select(d.id_name, *d.business_key)
        members[d.table] = numbered.group_members.get(d.table, 0)
    return out


def _aligned(d: GeneratedDimension, width: int):
    ordered = list(d.order_by or ()) + [c for c in d.business_key if c not in (d.order_by or ())]
    cols = [F.col(c).alias(f"_k{i}") for i, c in enumerate(ordered)]
    cols += [F.lit(None).cast("string").alias(f"_k{i}") for i in range(len(ordered), width)]
    return ordered, cols


def _tagged_members(rows: DataFrame, dims: Sequence[GeneratedDimension], width: int) -> DataFrame:
    """``(_dim, _k0.._k{width-1})`` for every complete business key of every dimension, in one scan:
    each row yields an array of tagged keys (NULL where incomplete) that is exploded."""
    entries = []
    for d in dims:
        _, cols = _aligned(d, width)
        entries.append(F.when(all_present(d.business_key), F.struct(F.lit(d.table).alias("_dim"), *cols)))
    exploded = rows.select(F.explode(F.array(*entries)).alias("_m")).where(F.col("_m").isNotNull())
    return exploded.select("_m.*")


def extend_generated(rows: DataFrame, dims: Sequence[GeneratedDimension], existing: dict[str, DataFrame],
                     partitions: int | None = None) -> dict:
    """Extend numbered dimensions with the new complete business keys of ``rows``, in one pass.

    Existing members keep their ids; new members of each dimension are numbered in key order after
    that dimension's greatest id. Returns ``table -> Numbered`` with old and new members."""
    from starweave.operators.keys import Numbered
    width = max(len(d.business_key) for d in dims)
    old = []
    for d in dims:
        _, old_cols = _aligned(d, width)
        old.append(existing[d.table].select(F.lit(d.table).alias("_dim"), *old_cols, F.col(d.id_name).alias("_id")))
    union_fresh, union_old = _tagged_members(rows, dims, width), old[0]
    for o in old[1:]:
        union_old = union_old.unionByName(o)
    keys = ["_dim"] + [f"_k{i}" for i in range(width)]
    union_old = union_old.checkpoint(eager=True)
    # padding columns are NULL on both sides, so keys compare NULL-safe
    match = [F.col(f"n.{k}").eqNullSafe(F.col(f"o.{k}")) for k in keys]
    new = union_fresh.distinct().alias("n").join(union_old.select(*keys).alias("o"), match, "left_anti") \
                     .select(*[F.col(f"n.{k}").alias(k) for k in keys])
    numbered = dense_key(new, [f"_k{i}" for i in range(width)], "_id", partitions, group="_dim")
    start = {r["_dim"]: (r["m"] or 0, r["n"]) for r in union_old.groupBy("_dim").agg(
        F.max("_id").alias("m"), F.count(F.lit(1)).alias("n")).collect()}
    offsets = F.create_map(*[x for d in dims for x in (F.lit(d.table), F.lit(start.get(d.table, (0, 0))[0]).cast("bigint"))])
    grown = union_old.unionByName(numbered.table.withColumn("_id", F.col("_id") + F.element_at(offsets, F.col("_dim"))))
    out = {}
    for d in dims:
        ordered, _ = _aligned(d, width)
        t = grown.where(F.col("_dim") == F.lit(d.table))
        t = t.select(F.col("_id").alias(d.id_name), *[F.col(f"_k{i}").alias(c) for i, c in enumerate(ordered)])
        members = start.get(d.table, (0, 0))[1] + numbered.group_members.get(d.table, 0)
        out[d.table] = Numbered(t.select(d.id_name, *d.business_key), members)
    return out


def build_fact(source: DataFrame, model: StarModel, lookups: Sequence[Lookup], one_per_grain: bool = False) -> DataFrame:
    """One row per grain value (NULL being one value) with surrogate ids looked up.

    The grain row is the latest-arrived one when the model names an arrival column, then the
    first in column order; its business keys are swapped for the ids of the given dimensions. With ``one_per_grain`` the
    source has one row per grain value already, and its rows stay where they are.
    """
    by_id = {lk.id_name: lk for lk in lookups}
    needed = [model.grain]
    for c in model.fact_columns:
        if c in by_id:
            needed += [k for k in by_id[c].business_key if k not in needed]
        elif model.event_time is not None and c == model.event_time.name:
            if model.event_time.source not in needed:
                needed.append(model.event_time.source)
        elif c not in needed:
            needed.append(c)
    arrival = model.arrival if model.arrival in source.columns else None
    rows = source.select(*needed, *([arrival] if arrival else []))
    if one_per_grain:
        rows = rows.select(*needed)
    elif arrival:
        rows = first_row_per_key(rows, [model.grain], order_by=[arrival] + needed[1:],
                                 descending=[arrival])
    else:
        rows = first_row_per_key(rows, [model.grain])
    fact = lookup_ids(rows, [by_id[c] for c in model.fact_columns if c in by_id])
    fact = with_event_time(fact, model)
    return fact.select(*model.fact_columns)


def normalize(source: DataFrame, model: StarModel, partitions: int | None = None,
              generated: dict | None = None, one_per_grain: bool = False) -> Star:
    """Split a flat table into the model's dimensions and fact.

    Generated dimensions are numbered once and kept in the shared checkpoint folder; the fact's
    lookups and every later reader use those same ids. ``generated`` may supply already numbered
    dimensions (name -> ``Numbered``), for example ones kept stable across deliveries.
    ``one_per_grain`` says that the source has one row per grain value.
    """
    star = Star(model)
    for dim in model.natural:
        star.tables[dim.table] = build_natural(source, model, dim)
    if generated:
        for name, numbered in generated.items():
            star.tables[name] = numbered.table
            star.members[name] = numbered.members
    else:
        star.tables.update(number_generated(source, model.generated, star.members, partitions))
    star.tables[model.fact_table] = build_fact(source, model, star.lookups(), one_per_grain)
    return star


def row_counts(star: Star) -> DataFrame:
    """``(table_name, row_count)`` for every table of a star, empty ones included, in one job."""
    names = star.model.table_names
    union = star.tables[names[0]].sparkSession.createDataFrame([(n, 0) for n in names], "table_name string, n int")
    for name in names:
        union = union.unionByName(star.tables[name].select(F.lit(name).alias("table_name"), F.lit(1).alias("n")))
    return union.groupBy("table_name").agg(F.sum("n").alias("row_count"))


def model_from_dict(spec: dict) -> StarModel:
    """A model from plain data (for example parsed JSON or YAML)::

        {"fact_table": "FactVisit", "grain": "visit_id", "fact_columns": [...],
         "event_time": {"name": "visit_date", "source": "visit_datetime"},
         "arrival": "ingested_at",
         "natural": [{"table": "DimPatient", "key": "patient_id", "attributes": [...],
                      "drop_null_key": false, "status": {"name": "patient_status"}}],
         "generated": [{"table": "DimLocation", "id_name": "location_id",
                        "business_key": ["clinic_name", "room_number"], "order_by": null}]}
    """
    def status(d):
        if not d:
            return None
        return Status(d["name"], d.get("last_name", "last_visit"), d.get("cutoff", DEFAULT_CUTOFF),
                      tuple(d.get("labels", ("Inactive", "Active"))))

    natural = tuple(NaturalDimension(d["table"], d["key"], tuple(d["attributes"]), bool(d.get("drop_null_key", False)),
                                     status(d.get("status"))) for d in spec.get("natural", ()))
    generated = tuple(GeneratedDimension(d["table"], d["id_name"], tuple(d["business_key"]),
                                         tuple(d["order_by"]) if d.get("order_by") else None)
                      for d in spec.get("generated", ()))
    et = spec.get("event_time")
    event_time = EventTime(et["name"], et["source"], bool(et.get("strict", False)), bool(et.get("parse", True))) if et else None
    return StarModel(spec["fact_table"], spec["grain"], natural, generated, tuple(spec["fact_columns"]),
                     event_time, spec.get("arrival"))


def model_to_dict(model: StarModel) -> dict:
    """The plain-data form of a model, the inverse of ``model_from_dict``."""
    def status(s):
        return None if s is None else {"name": s.name, "last_name": s.last_name, "cutoff": s.cutoff,
                                       "labels": list(s.labels)}
    return {
        "fact_table": model.fact_table, "grain": model.grain, "fact_columns": list(model.fact_columns),
        "arrival": model.arrival,
        "event_time": None if model.event_time is None else {
            "name": model.event_time.name, "source": model.event_time.source,
            "strict": model.event_time.strict, "parse": model.event_time.parse},
        "natural": [{"table": d.table, "key": d.key, "attributes": list(d.attributes),
                     "drop_null_key": d.drop_null_key, "status": status(d.status)} for d in model.natural],
        "generated": [{"table": d.table, "id_name": d.id_name, "business_key": list(d.business_key),
                       "order_by": list(d.order_by) if d.order_by else None} for d in model.generated],
    }
