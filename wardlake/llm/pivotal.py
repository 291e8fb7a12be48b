"""Size-weighted pivotal sampling (dependent rounding) using only built-in Spark functions.

The method follows Deville and Tillé, "Unequal probability sampling without replacement through a
splitting method", 1998. A unit's mass is its size times its inclusion probability. Each step pairs
two undecided units and transfers mass between them until one is selected (mass equals size) or
rejected (mass is zero). The direction is randomized so that neither unit's expected mass changes,
and the other unit, the survivor, carries over to the next step. This preserves every inclusion
probability and, unlike independent sampling, also the total mass.

Sampling runs as a tree reduction: it starts at the leaves, and each node passes its one survivor to
its parent. No node holds many more than `fan_in` units, regardless of group size.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.sources.scratch import materialize

FAN_IN = 512


def pivotal_sample(
    units: DataFrame, max_group_size: int, seed: int, fan_in: int = FAN_IN
) -> DataFrame:
    """Return the `group` and `unit` of each sampled unit.

    `units` has a `group`, a `unit` that is unique within it, a positive `size`, an inclusion
    probability `chance`, and the group's `members` count, which is at most `max_group_size`.

    A group's last undecided unit is selected if its mass is at least half its size, so the total
    sampled size differs from the group's mass by at most half that unit. Large units are processed
    first, so the last one tends to be small. Random values are hashes of `seed` and the unit, which
    makes reruns and task retries deterministic.
    """
    if fan_in < 2:
        raise ValueError("a node must have room for two units")
    num_levels = max(math.ceil(math.log(max(max_group_size, 1), fan_in)), 1)
    num_leaves = F.ceil(F.col("members") / fan_in)
    undecided = units.select(
        "group",
        F.pmod(F.xxhash64(F.lit(seed), "unit"), num_leaves).alias("node"),
        "unit",
        "size",
        (F.col("size") * F.col("chance")).cast("double").alias("mass"),
    )
    selected_dfs = []
    for level in range(num_levels):
        nodes = materialize(_sample_within_nodes(undecided, seed, level))
        selected_dfs.append(nodes.select("group", F.explode("full").alias("unit")))
        undecided = nodes.selectExpr(
            "group", f"node div {fan_in} AS node", "survivor.*"
        )
    selected_dfs.append(undecided.where("2 * mass >= size").select("group", "unit"))
    return reduce(DataFrame.union, selected_dfs)


def _sample_within_nodes(undecided: DataFrame, seed: int, level: int) -> DataFrame:
    """Return the selected units (`full`) and the undecided `survivor` per `group` and `node`."""
    # The processing order and the random outcomes must come from independent hashes.
    sort_key, random_value = (
        F.xxhash64(F.lit([seed, level, salt]), "group", "unit") for salt in range(2)
    )
    random_value = F.shiftrightunsigned(random_value, 11) / 2**53
    candidate = F.struct(
        "size", sort_key.alias("turn"), random_value.alias("draw"), "unit", "mass"
    )
    nodes = undecided.groupBy("group", "node").agg(
        F.sort_array(F.collect_list(candidate), asc=False).alias("entrants")
    )
    first = F.col("entrants")[0]
    candidates = F.col("entrants")
    initial_state = _sampling_state(
        _unit_with_mass(first, first["mass"]), F.slice(candidates["unit"], 1, 0)
    )
    final_state = F.aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, _pivotal_step
    )
    return nodes.select("group", "node", F.inline(F.array(final_state)))


def _pivotal_step(standing: Column, challenger: Column) -> Column:
    """Transfer mass between the survivor in the `standing` state and the next unit."""
    survivor = standing["survivor"]
    total_mass = survivor["mass"] + challenger["mass"]
    max_mass = F.least(total_mass, survivor["size"])
    min_mass = F.greatest(total_mass - challenger["size"], F.lit(0))
    survivor_gains = (
        challenger["draw"] * (max_mass - min_mass) < survivor["mass"] - min_mass
    )

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        remainder = _unit_with_mass(donor, total_mass - recipient["size"])
        recipient_selected = _sampling_state(
            remainder, F.concat(standing["full"], F.array(recipient["unit"]))
        )
        donor_rejected = _sampling_state(
            _unit_with_mass(recipient, total_mass), standing["full"]
        )
        return F.when(total_mass >= recipient["size"], recipient_selected).otherwise(
            donor_rejected
        )

    return F.when(survivor_gains, transfer_mass(survivor, challenger)).otherwise(
        transfer_mass(challenger, survivor)
    )


def _unit_with_mass(unit: Column, mass: Column) -> Column:
    return F.struct(
        unit["unit"].alias("unit"), unit["size"].alias("size"), mass.alias("mass")
    )


def _sampling_state(survivor: Column, selected: Column) -> Column:
    return F.struct(survivor.alias("survivor"), selected.alias("full"))
