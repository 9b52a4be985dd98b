"""Dimension maintenance: add, rename and delete members in bulk, and grow
a dimension with the names an import uses.

Adding and renaming are defined one change at a time (a change sees the
effect of every earlier one). They are resolved here in rounds: each round
decides, all at once, every pending change that no earlier pending change can
influence, so a round is a handful of joins and the number of rounds is the
length of the longest chain of dependent changes, not the number of changes.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.ids import advance_counter, counter_value, number_rows
from quire.session import checkpoint


@dataclasses.dataclass(frozen=True)
class MemberChange:
    members: DataFrame
    id_counters: DataFrame | None
    outcomes: DataFrame


def _taken(values: DataFrame, column: str) -> DataFrame:
    return values.select(F.col(column).alias("_value")).where(F.col("_value").isNotNull()).distinct()


def add_members(dimension: DataFrame, id_counters: DataFrame, table_name: str, candidates: DataFrame,
                unique: Sequence[str] = ("name",)) -> MemberChange:
    """Append candidates (``position``, ``id``, member columns) with new ids.

    A candidate is rejected when its id is set and non-zero, or when any of its
    ``unique`` columns (NULL excepted) equals an existing member's value or an
    earlier accepted candidate's; comparisons are exact. Accepted candidates
    get ids from the table's counter in position order.
    """
    unique = list(unique)
    preset = F.coalesce(F.col("id"), F.lit(0)) != 0
    pending = candidates.where(~preset)
    rejected_ids = candidates.where(preset).select("position")
    taken = {u: _taken(dimension, u) for u in unique}
    accepted_parts: list[DataFrame] = []
    clashed_parts: list[DataFrame] = []
    while True:
        clash = F.lit(False)
        flagged = pending
        for u in unique:
            marker = taken[u].select("_value", F.lit(True).alias(f"_hit_{u}"))
            flagged = flagged.join(marker, flagged[u] == marker["_value"], "left").drop("_value")
            clash = clash | F.col(f"_hit_{u}").isNotNull()
        flagged = checkpoint(flagged.withColumn("_clash", clash))
        clashed_parts.append(flagged.where("_clash").select("position"))
        live = flagged.where(~F.col("_clash")).drop("_clash", *[f"_hit_{u}" for u in unique])
        safe = F.lit(True)
        for u in unique:
            first = live.where(F.col(u).isNotNull()).groupBy(u).agg(F.min("position").alias(f"_first_{u}"))
            live = live.join(first, u, "left")
            safe = safe & (F.col(u).isNull() | (F.col(f"_first_{u}") == F.col("position")))
        live = checkpoint(live.withColumn("_safe", safe).drop(*[f"_first_{u}" for u in unique]))
        round_accepted = live.where("_safe").drop("_safe")
        if round_accepted.limit(1).count() == 0:
            break
        accepted_parts.append(round_accepted)
        for u in unique:
            taken[u] = taken[u].unionByName(_taken(round_accepted, u))
        pending = live.where(~F.col("_safe")).drop("_safe")
    accepted = accepted_parts[0] if accepted_parts else candidates.limit(0)
    for part in accepted_parts[1:]:
        accepted = accepted.unionByName(part)
    start = counter_value(id_counters, table_name)
    numbered = number_rows(accepted.drop("id"), ["position"], start, id_col="id")
    numbered = checkpoint(numbered)
    added = numbered.count()
    member_columns = dimension.columns
    rejected = rejected_ids
    for part in clashed_parts:
        rejected = rejected.unionByName(part)
    outcomes = numbered.select("position", F.lit("added").alias("status"), "id").unionByName(
        rejected.select("position", F.lit("rejected").alias("status"), F.lit(None).cast("bigint").alias("id")))
    return MemberChange(
        members=dimension.unionByName(numbered.select(*member_columns)),
        id_counters=advance_counter(id_counters, table_name, start + added),
        outcomes=outcomes,
    )


def update_members(dimension: DataFrame, changes: DataFrame) -> MemberChange:
    """Rename members by id; ``changes`` holds (position, id, name) in apply order.

    A change is rejected for a NULL id ('missing id'), an unknown id
    ('unknown id') or a new name held, at that point, by another member
    ('name clash'). A change to the member's current name is 'unchanged'.
    Outcomes: position, id, status, reason and the member's name afterwards.
    """
    state = checkpoint(dimension.select("id", "name"))
    known = state.select("id", F.lit(True).alias("_known"))
    checked = changes.select("position", "id", F.col("name").alias("target")).join(known, "id", "left")
    invalid = checked.where(F.col("id").isNull() | F.col("_known").isNull()).select(
        "position", "id", F.lit("rejected").alias("status"),
        F.when(F.col("id").isNull(), F.lit("missing id")).otherwise(F.lit("unknown id")).alias("reason"))
    pending = checkpoint(checked.where(F.col("_known").isNotNull()).drop("_known"))
    decided_parts: list[DataFrame] = []
    # The earliest pending change is always safe, so every change gets decided.
    while pending.limit(1).count():
        with_current = pending.join(state.withColumnRenamed("name", "current"), "id", "left")
        by_member = pending.groupBy("id").agg(F.min("position").alias("_first_member"))
        by_target = pending.groupBy("target").agg(F.min("position").alias("_first_target"))
        by_holder = with_current.groupBy(F.col("current").alias("target")).agg(F.min("position").alias("_first_holder"))
        # A member keeps its name until earlier changes that want this name are judged.
        by_wish = by_target.select(F.col("target").alias("current"), F.col("_first_target").alias("_first_wish"))
        # Several members may share a name; the lowest and highest of them tell whether another one holds it.
        holders = state.groupBy(F.col("name").alias("target")).agg(F.min("id").alias("_lowest"), F.max("id").alias("_highest"))
        scored = (with_current.join(by_member, "id", "left").join(by_target, "target", "left")
                  .join(by_holder, "target", "left").join(holders, "target", "left").join(by_wish, "current", "left"))
        safe = ((F.col("_first_member") == F.col("position")) & (F.col("_first_target") == F.col("position"))
                & (F.col("_first_holder").isNull() | (F.col("_first_holder") >= F.col("position")))
                & (F.col("_first_wish").isNull() | (F.col("_first_wish") >= F.col("position"))))
        scored = checkpoint(scored.withColumn("_safe", safe))
        decided = scored.where("_safe").select(
            "position", "id", "target", "current",
            F.when((F.col("_lowest") != F.col("id")) | (F.col("_highest") != F.col("id")), F.lit("rejected"))
            .when(F.col("target") == F.col("current"), F.lit("unchanged"))
            .otherwise(F.lit("renamed")).alias("status"))
        decided_parts.append(decided)
        renames = decided.where(F.col("status") == "renamed").select("id", F.col("target").alias("_new"))
        state = checkpoint(state.join(renames, "id", "left").select("id", F.coalesce("_new", "name").alias("name")))
        pending = checkpoint(scored.where(~F.col("_safe")).select("position", "id", "target"))
    outcomes = invalid.select("position", "id", "status", "reason")
    for part in decided_parts:
        outcomes = outcomes.unionByName(part.select(
            "position", "id", "status",
            F.when(F.col("status") == "rejected", F.lit("name clash")).alias("reason")))
    outcomes = outcomes.join(state.withColumnRenamed("name", "name_after"), "id", "left").select(
        "position", "id", "status", "reason", F.col("name_after").alias("name"))
    members = dimension.drop("name").join(state, "id", "inner").select(*dimension.columns)
    return MemberChange(members=members, id_counters=None, outcomes=outcomes)


def delete_members(dimension: DataFrame, articles: DataFrame, key: str, requests: DataFrame) -> MemberChange:
    """Restricted delete of (position, id, name) requests.

    Checks in order: id present, id exists, name matches exactly, no article
    refers to the member. The first failing check is the reason.
    """
    refs = articles.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("_refs"))
    members = dimension.select("id", F.col("name").alias("_stored_name")).join(refs, "id", "left")
    checked = requests.join(members, "id", "left")
    reason = (F.when(F.col("id").isNull(), F.lit("missing id"))
              .when(F.col("_stored_name").isNull(), F.lit("unknown id"))
              .when(~F.col("name").eqNullSafe(F.col("_stored_name")), F.lit("name mismatch"))
              .when(F.coalesce(F.col("_refs"), F.lit(0)) > 0, F.lit("referenced")))
    outcomes = checked.select("position", "id", reason.alias("reason")).select(
        "position", "id", F.when(F.col("reason").isNull(), F.lit("deleted")).otherwise(F.lit("rejected")).alias("status"), "reason")
    deleted = outcomes.where(F.col("status") == "deleted").select("id").distinct()
    remaining = dimension.join(deleted, "id", "left_anti")
    return MemberChange(members=remaining, id_counters=None, outcomes=outcomes)


def grow_members(dimension: DataFrame, id_counters: DataFrame, table_name: str, uses: DataFrame,
                 order: Sequence[str]) -> MemberChange:
    """Get-or-create by exact name: every unseen name in ``uses`` becomes a member.

    ``uses`` holds a ``name`` column and the ``order`` columns of each use.
    Unseen names are numbered from the table's counter in order of first use. Their
    other columns come from that use if ``uses`` has them, else they are NULL.
    Outcomes list every member afterwards with ``new`` marking the added ones.
    """
    order = list(order)
    described = [c for c in dimension.columns if c not in ("id", "name", *order) and c in uses.columns]
    first_use = uses.where(F.col("name").isNotNull()).groupBy("name").agg(F.min(F.struct(*order, *described)).alias("_first"))
    unseen = first_use.join(dimension.select("name"), "name", "left_anti")
    unseen = unseen.select("name", *[F.col(f"_first.{c}").alias(c) for c in order + described])
    start = counter_value(id_counters, table_name)
    numbered = checkpoint(number_rows(unseen, order + ["name"], start, id_col="id"))
    added = numbered.count()
    extra = {c: F.lit(None).cast(dimension.schema[c].dataType) for c in dimension.columns if c not in ("id", "name", *described)}
    new_members = numbered.select("id", "name", *described).withColumns(extra).select(*dimension.columns)
    members = dimension.unionByName(new_members)
    outcomes = dimension.select("id", "name", F.lit(False).alias("new")).unionByName(
        new_members.select("id", "name", F.lit(True).alias("new")))
    return MemberChange(members=members, id_counters=advance_counter(id_counters, table_name, start + added),
                        outcomes=outcomes)
