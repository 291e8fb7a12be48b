"""Three strategies for merging a change feed into an SCD2 table.

- `merge` only appends to a timeline. It skips no-op changes and rejects late-arriving ones, so it
  is idempotent.
- `backfill` rebuilds the timelines of changed keys, inserting late-arriving changes in date order.
- `merge_unguarded` skips these checks and reproduces the output of a plain SQL MERGE.

A feed has the table's columns plus a `change_id`. Rows with the same `change_id` are duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.hashing import fingerprint
from wardlake.operators.joins import (
    can_broadcast,
    skew_join,
    prefilter_by_keys,
    split_by_bloom_filter,
)
from wardlake.operators.rows import distinct_rows, first_per_group, descending_key
from wardlake.operators.scd2.dimension import CHANGE_ID, CURRENT, END, START, Dimension
from wardlake.operators.scd2.versions import (
    derive_end_dates,
    current_versions,
    tiebreak_order,
)
from wardlake.sources.scratch import materialize_counted

ACTION = "action"


class Action:
    """The actions `merge` can take for a change, in order of precedence."""

    UNUSABLE = "unusable"  # Null key or start date
    SUPERSEDED = "superseded"  # A higher change_id has the same key and start date
    LATE = "late"  # Starts on or before the key's latest stored start date
    UNCHANGED = "unchanged"  # Same attributes as the preceding version
    NEW_KEY = "new_key"  # Inserted as the first version of its key
    NEW_VERSION = "new_version"  # Inserted as a subsequent version

    REJECTED = (UNUSABLE, LATE)
    APPLIED = (NEW_KEY, NEW_VERSION)


def usable_changes(changes: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the changes with a non-null key and start date."""
    return changes.where(_has_key_and_start(dimension))


def unusable_changes(changes: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct changes with a null key or start date, in `decide`'s output schema."""
    unusable_df = changes.where(~_has_key_and_start(dimension)).select(
        *_change_columns(dimension)
    )
    return distinct_rows(unusable_df).withColumn(ACTION, F.lit(Action.UNUSABLE))


def winning_changes(changes: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the change with the highest `change_id` for each key and start date."""
    usable_df = usable_changes(changes, dimension).select(*_change_columns(dimension))
    return first_per_group(usable_df, [dimension.key, START], descending_key(CHANGE_ID))


def decide(
    history: DataFrame, candidates_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add the merge `action` to candidate versions, which must be unique per key and start date.

    Records are compared by fingerprint, so the history's attributes are never shuffled.
    """
    key = dimension.key
    record_hash = fingerprint(dimension.attributes).alias("_record")
    latest_starts_df = history.groupBy(key).agg(F.max(START).alias("_latest_start"))
    current_hashes_df = current_versions(history).select(key, record_hash).distinct()
    compared_df = (
        candidates_df.select("*", record_hash)
        .join(latest_starts_df, key, "left")
        .withColumn("_is_late", F.expr(f"({START} <= _latest_start) IS TRUE"))
        .withColumns(
            {
                "_is_first": F.lag("_is_late", 1, True).over(dimension.timeline),
                "_previous": F.lag("_record").over(dimension.timeline),
            }
        )
        .join(
            current_hashes_df.withColumn("_is_stored", F.lit(True)),
            [key, "_record"],
            "left",
        )
    )
    action = (
        F.when(F.col("_is_late"), Action.LATE)
        .when(
            F.expr("if(_is_first, _is_stored, _record = _previous)"), Action.UNCHANGED
        )
        .when(F.expr("_is_first AND _latest_start IS NULL"), Action.NEW_KEY)
        .otherwise(Action.NEW_VERSION)
    )
    return compared_df.select(*candidates_df.columns, action.alias(ACTION))


def decide_feed(
    history: DataFrame, changes: DataFrame, dimension: Dimension
) -> DataFrame:
    """Deduplicate a feed with `winning_changes`, then classify each change with `decide`."""
    return decide(history, winning_changes(changes, dimension), dimension)


def explain_changes(
    history: DataFrame, changes: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the action `merge` would take for each distinct `change_id`."""
    affected_df = prefilter_by_keys(history, changes, [dimension.key], changes.count())
    classified_df = decide_feed(affected_df, changes, dimension)
    fallback_action = F.when(
        _has_key_and_start(dimension), Action.SUPERSEDED
    ).otherwise(Action.UNUSABLE)
    return (
        changes.select(CHANGE_ID, dimension.key, START)
        .distinct()
        .join(classified_df.select(CHANGE_ID, ACTION), CHANGE_ID, "left")
        .withColumn(ACTION, F.coalesce(ACTION, fallback_action))
    )


def applied_changes(classified_df: DataFrame) -> DataFrame:
    """Filter the output of `decide` to the changes that become versions."""
    return classified_df.where(F.col(ACTION).isin(*Action.APPLIED))


def versions_to_add(classified_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Convert `applied_changes` to versions, each ending the day before its key's next version."""
    return derive_end_dates(applied_changes(classified_df), dimension).select(
        *dimension.columns
    )


def add_versions(
    history: DataFrame,
    inserts_df: DataFrame,
    dimension: Dimension,
    at_most: int | None = None,
) -> DataFrame:
    """Insert versions and close each key's current rows the day before its first new version.

    Closed rows pass through unchanged, so `history` may contain only the current rows. `at_most` is
    an upper bound on the row count of `inserts_df`. If it is within the broadcast threshold,
    `history` is not shuffled. Otherwise, only rows whose key passes a Bloom filter are shuffled.
    """
    if can_broadcast(inserts_df, at_most):
        affected_df = history
        unaffected_df = history.limit(0)
    else:
        key = F.col(dimension.key).cast(history.schema[dimension.key].dataType)
        affected_df, unaffected_df = split_by_bloom_filter(
            history, inserts_df.select(key), [dimension.key]
        )
    end_dates_df = inserts_df.groupBy(dimension.key).agg(
        F.date_sub(F.min(START), 1).alias("_last_day")
    )
    should_close = F.col(CURRENT) & F.col("_last_day").isNotNull()
    updated_df = skew_join(
        affected_df, end_dates_df, [dimension.key], "left", at_most=at_most
    ).withColumns(
        {
            END: F.when(should_close, F.col("_last_day")).otherwise(F.col(END)),
            CURRENT: F.col(CURRENT) & ~should_close,
        }
    )
    existing_df = updated_df.select(*history.columns).unionByName(unaffected_df)
    return existing_df.unionByName(inserts_df, allowMissingColumns=True)


def merge(history: DataFrame, changes: DataFrame, dimension: Dimension) -> DataFrame:
    """Merge `changes` into `history` idempotently, skipping no-op and late-arriving changes."""
    classified_df = decide_feed(history, changes, dimension)
    inserts_df, insert_count = materialize_counted(
        versions_to_add(classified_df, dimension)
    )
    return add_versions(history, inserts_df, dimension, insert_count)


def merge_unguarded(
    history: DataFrame, changes: DataFrame, dimension: Dimension
) -> DataFrame:
    """Reproduce a close-and-insert MERGE of each key's latest change, including its defects.

    Such a MERGE stages every change twice, once to close and once to insert, and inserts any staged
    row that matches no current row. A key with no current row therefore gets a duplicate insert.
    Current rows are closed even if nothing changed or they would end before they start.
    """
    key = dimension.key
    usable_df = usable_changes(changes, dimension).select(CHANGE_ID, *dimension.columns)
    current_keys_df = (
        current_versions(history)
        .select(key)
        .distinct()
        .withColumn("_inserts", F.lit(1))
    )
    inserts_df, insert_count = materialize_counted(
        first_per_group(usable_df, [key], descending_key(CHANGE_ID))
        .join(current_keys_df, key, "left")
        .withColumn(
            "_insert", F.explode(F.sequence(F.lit(1), F.coalesce("_inserts", F.lit(2))))
        )
        .select(*dimension.columns)
    )
    return add_versions(history, inserts_df, dimension, insert_count)


def backfill(history: DataFrame, changes: DataFrame, dimension: Dimension) -> DataFrame:
    """Insert changes into `history` in effective date order, leaving other keys unchanged."""
    usable_df = usable_changes(changes, dimension)
    changed_keys_df = usable_df.select(dimension.key).distinct()
    affected_df = skew_join(history, changed_keys_df, [dimension.key], "left_semi")
    unaffected_df = skew_join(history, changed_keys_df, [dimension.key], "left_anti")
    rebuilt_df = rebuild_timelines(affected_df, usable_df, dimension)
    return unaffected_df.unionByName(rebuilt_df).select(*history.columns)


def rebuild_timelines(
    history: DataFrame, usable_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Build a contiguous timeline for each key in `history` or the changes in `usable_df`.

    For each key and start date, the highest `change_id` takes precedence and nulls rank last.
    If `history` has a `change_id` column, it is preserved and used in this ordering, so the result
    does not depend on how the feed is batched or the order in which batches arrive.
    """
    candidates_df = usable_df.select(*dimension.columns, CHANGE_ID).unionByName(
        history, allowMissingColumns=True
    )
    deduplicated_df = first_per_group(
        candidates_df,
        [dimension.key, START],
        F.isnull(CHANGE_ID),
        descending_key(CHANGE_ID),
        *tiebreak_order(),
    )
    return derive_end_dates(deduplicated_df, dimension).select(*history.columns)


def _has_key_and_start(dimension: Dimension) -> Column:
    return F.isnotnull(dimension.key) & F.isnotnull(START)


def _change_columns(dimension: Dimension) -> tuple[str, ...]:
    return (CHANGE_ID, dimension.key, *dimension.attributes, START)
