"""Keyed upserts and the period-cursor load of landed observation batches.

The loads apply landed batches in landing order. Instead of replaying them
one by one, the result is computed in one plan:

* For a table merged by key, the period mark before batch *b* is the
  greatest time in the table before it. Kept rows are never deleted and the
  greatest time of a batch is kept whenever any of its rows is, so the mark
  equals the running maximum of the earlier batches' greatest times (and of
  the table's greatest time before the load), floored at '0000000000'. A
  table replaced by each batch follows a short recurrence instead. Both are
  one fold over a per-batch summary (one row per batch, not per cell), which
  is computed once and broadcast under a checked size.
* The winner of each key is then the kept row of the latest batch, ranked
  inside a batch by the tie-break columns. Rows go to their key's partition
  once and are sorted there. The long label texts, which many cells share,
  stay behind: a row carries their numbers (see ``with_numbered_labels``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areastat import schemas

INITIAL_MARK = "0000000000"


def pick_latest(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row greatest by ``order`` (NULL lowest), then by
    the remaining columns, so the choice is deterministic."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_winner")
    return (df.groupBy(*keys).agg(packed)
            .select(*keys, *[F.col("_winner").getField(c).alias(c) for c in order + rest])
            .select(df.columns))


# Labels are replaced by numbers while they are at most this many characters in
# all; they are broadcast. Above it the rows keep their texts.
MAX_LABEL_CHARACTERS = 32_000_000


def label_numbers(cells: DataFrame, labels: list[str]) -> DataFrame | None:
    """Each distinct text of the ``labels`` columns with a number; numbers rank
    as the texts do. None if the texts are too long to broadcast."""
    texts = cells.select(F.explode(F.array(*labels)).alias("label")).where("label IS NOT NULL").distinct().persist()
    characters = texts.agg(F.sum(F.length("label"))).first()[0] or 0
    numbers = None
    if characters <= MAX_LABEL_CHARACTERS:
        numbers = texts.orderBy("label").select("label", F.monotonically_increasing_id().alias("number")).persist()
        numbers.count()  # numbered once, so both directions agree
    texts.unpersist()
    return numbers


def _translate(rows: DataFrame, columns: list[str], numbers: DataFrame, source: str, to: str) -> DataFrame:
    for c in columns:
        entry = F.broadcast(numbers.select(F.col(source).alias("_from"), F.col(to).alias("_to")))
        rows = rows.join(entry, F.col(c) == F.col("_from"), "left").drop(c, "_from").withColumnRenamed("_to", c)
    return rows


def numbered(cells: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``cells`` with numbers for their label texts, and a function that gives such rows
    the texts back."""
    labels = [c for c in schemas.OBSERVATION_LABELS if c in cells.columns]
    numbers = label_numbers(cells, labels) if labels else None
    if numbers is None:
        return cells, lambda rows: rows
    return _translate(cells, labels, numbers, "label", "number"), lambda rows: _translate(rows, labels, numbers, "number", "label")


def with_numbered_labels(cells: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` done on cells that carry numbers for their label texts; its rows
    get the texts back. Shuffles and sorts of ``work`` thus stay narrow."""
    narrow, with_texts = numbered(cells)
    return with_texts(work(narrow))


def _named(rows: DataFrame) -> DataFrame:
    """A table without a name is stored like one with an empty name."""
    return rows.withColumn("table_name", F.coalesce("table_name", F.lit("")))


def latest_cells(cells: DataFrame, settled: DataFrame | None = None, pages: DataFrame | None = None) -> DataFrame:
    """The winner of each observation key: the latest ``landed_at``, then the
    greatest by the tie-break columns that ``cells`` has. A row of ``pages`` wins
    against any of ``cells``. ``settled`` rows share no key with the others and are
    added as they are. The rows of a partition are sorted by table, as they are stored."""
    columns = cells.columns
    order = ["landed_at", *(c for c in schemas.OBSERVATION_TIEBREAK if c in columns)]
    if pages is not None:
        order = ["_paged", *order]
        cells = cells.withColumn("_paged", F.lit(False)).unionByName(pages.select(columns).withColumn("_paged", F.lit(True)))
        settled = None if settled is None else settled.withColumn("_paged", F.lit(False))

    def winners(rows: DataFrame) -> DataFrame:
        # Dealt out before the aggregation, which would else sort each scanned split first.
        return pick_latest(_named(rows).repartition(*schemas.OBSERVATION_KEY), ["table_name", *schemas.OBSERVATION_KEY], order)

    def with_settled(rows: DataFrame) -> DataFrame:
        latest = winners(rows.where("NOT _settled").drop("_settled"))
        return latest.unionByName(_named(rows.where("_settled").drop("_settled"))).sortWithinPartitions("table_name")

    if settled is None:
        return with_numbered_labels(cells, winners).select(columns)
    both = cells.withColumn("_settled", F.lit(False)).unionByName(settled.withColumn("_settled", F.lit(True)))
    return with_numbered_labels(both, with_settled).select(columns)


def sorted_by_table(cells: DataFrame) -> DataFrame:
    """Rows in the order in which they are stored, so that the writer needn't sort them."""
    return with_numbered_labels(cells, lambda rows: _named(rows).sortWithinPartitions("table_name")).select(cells.columns)


def upsert_recent(target: DataFrame, batch: DataFrame, marks: DataFrame) -> DataFrame:
    """``upsert`` of cells at or past the ``mark`` of their table. Earlier periods
    of the target can't change and don't meet the batch."""
    dated = target.join(F.broadcast(marks), "stats_data_id", "left")  # one row per table
    recent = F.coalesce(F.col("time") >= F.col("mark"), F.lit(True))
    merged = upsert(dated.where(recent).select(target.columns), batch, schemas.OBSERVATION_KEY)
    return sorted_by_table(merged.unionByName(dated.where(~recent).select(target.columns)))


def reject_null_keys(df: DataFrame, keys: list[str], what: str = "row") -> DataFrame:
    """Fail the job on a row with a NULL key column."""
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    message = F.lit(f"{what} with a NULL key column among {', '.join(keys)}")
    return df.where(F.when(has_null, F.raise_error(message)).otherwise(F.lit(True)))


def matching(rows: DataFrame, others: DataFrame, keys: list[str], how: str = "left_semi") -> DataFrame:
    """Rows whose key is among ``others`` (or isn't, for ``left_anti``); NULL equals NULL."""
    wanted = others.select(*[F.col(k).alias(f"_other_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_other_{k}")) for k in keys]
    return rows.join(wanted, same, how)


def upsert(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Keyed merge: batch rows replace target rows of their key or are added;
    other target rows stay. ``batch`` must hold one row per key. NULL in a key
    column counts as a value, so merging the same batch again changes nothing.

    The anti join lets adaptive execution broadcast a small batch, so a daily
    batch does not shuffle the large target.
    """
    kept = matching(target, batch, keys, "left_anti")
    return kept.unionByName(batch.select(target.columns)).select(target.columns)


def configured_tables(specs: DataFrame) -> DataFrame:
    """How each configured table is loaded: by period cursor, and merged by key or replaced."""
    return specs.select(
        "stats_data_id", "table_name", "incremental",
        (F.coalesce(F.size("merge_keys"), F.lit(0)) > 0).alias("merged"))


def _configured(cells: DataFrame, specs: DataFrame) -> DataFrame:
    # table_specs is configuration, one row per configured table.
    return cells.join(F.broadcast(configured_tables(specs)), "stats_data_id")


def greatest_periods(cells: DataFrame, by: list[str], name: str) -> DataFrame:
    """The greatest time per group. A maximum of texts sorts all the rows that it is taken
    of, so it is taken of the distinct periods, which are few. Dealing those out by group
    keeps the optimizer from dropping ``distinct``, without which the maximum is the same."""
    return cells.select(*by, "time").distinct().repartition(*by).groupBy(*by).agg(F.max("time").alias(name))


def _batch_marks(cells: DataFrame, start_marks: DataFrame | None) -> DataFrame:
    """Per (table, landed batch): the period mark in force before the batch
    and whether it is the table's last batch.

    One scan of three columns gives a summary row per batch; each table's
    summaries, in landing order, are folded once. A table merged by key
    keeps every row it takes in, so its mark is the running maximum of the
    earlier batches' greatest periods. A table replaced by each batch holds
    only that batch's kept rows afterwards, so its next mark is the batch's
    greatest period when that was kept and the initial mark otherwise. The
    per-table list holds one entry per landed batch of the load, never cells.
    """
    summary = schemas.struct_of(("landed_at", schemas.TS), ("batch_max", schemas.S),
                                ("mark", schemas.S))
    batches = greatest_periods(cells, ["stats_data_id", "merged", "landed_at"], "batch_max")
    per_table = batches.groupBy("stats_data_id", "merged").agg(
        F.array_sort(F.collect_list(F.struct("landed_at", "batch_max"))).alias("bs"))
    if start_marks is not None:
        per_table = per_table.join(start_marks, "stats_data_id", "left")
    else:
        per_table = per_table.withColumn("start_mark", F.lit(None).cast("string"))
    floor = F.greatest(F.lit(INITIAL_MARK), F.coalesce("start_mark", F.lit(INITIAL_MARK)))

    def step(acc: Column, b: Column) -> Column:
        m, top = acc.getField("m"), b.getField("batch_max")
        replaced_next = F.when(top >= m, top).otherwise(F.lit(INITIAL_MARK))
        return F.struct(
            F.when(F.col("merged"), F.greatest(m, top)).otherwise(replaced_next).alias("m"),
            F.array_append(acc.getField("out"), F.struct(
                b.getField("landed_at").alias("landed_at"), top.alias("batch_max"),
                m.alias("mark"))).alias("out"))

    folded = F.aggregate(
        "bs", F.struct(floor.alias("m"), F.array().cast(T.ArrayType(summary)).alias("out")), step)
    exploded = per_table.select(
        "stats_data_id", F.explode(folded.getField("out")).alias("b"),
        F.array_max(F.transform("bs", lambda x: x.getField("landed_at"))).alias("last_at"))
    return exploded.select("stats_data_id", "b.landed_at", "b.mark",
                           (F.col("b.landed_at") == F.col("last_at")).alias("last_batch"))


# Batch marks are joined to the cells by broadcast up to this many rows (one
# row per table and landed batch, about 60 bytes each); above it the join
# shuffles both sides.
MAX_BROADCAST_BATCHES = 500_000


def _marks_side(marks: DataFrame) -> DataFrame:
    """Compute the batch marks once and broadcast them when their checked
    size allows, so the cells are never shuffled just to meet them.

    The summary is persisted rather than checkpointed: it is small, and a
    lost block is rebuilt from its short lineage. Marks that the caller has
    already persisted (and will release) are used as they are.
    """
    if not marks.is_cached:
        marks = marks.persist(StorageLevel.MEMORY_AND_DISK)
    return F.broadcast(marks) if marks.count() <= MAX_BROADCAST_BATCHES else marks


MARK_COLUMNS = ["stats_data_id", "landed_at", "mark", "last_batch"]


def batch_marks(cells: DataFrame, specs: DataFrame, target: DataFrame | None = None,
                known: DataFrame | None = None) -> DataFrame:
    """The period mark in force before each (table, landed batch) of ``cells``.

    ``target`` is the current table content, whose greatest period starts the
    marks. ``known`` holds marks recorded when batches were first seen
    (``stats_data_id``, ``landed_at``, ``mark``); they win, so a landed batch
    that arrives in several parts (files in different micro-batches) is
    filtered by one mark, the one in force before its first part.
    """
    configured = _configured(cells, specs)
    start = None
    if target is not None:
        start = greatest_periods(target, ["stats_data_id"], "start_mark")
    marks = _batch_marks(configured, start)
    if known is not None:
        recorded = known.select("stats_data_id", "landed_at", F.col("mark").alias("_known"))
        marks = (marks.join(recorded, ["stats_data_id", "landed_at"], "left")
                 .withColumn("mark", F.coalesce("_known", "mark")).drop("_known"))
    return marks.select(MARK_COLUMNS)


def apply_landed_batches(cells: DataFrame, specs: DataFrame, target: DataFrame | None = None,
                         marks: DataFrame | None = None) -> DataFrame:
    """Apply landed observation batches to the configured tables.

    ``cells`` holds landed rows of any number of batches (one ``landed_at``
    per table is one batch). Rows of unconfigured tables are ignored. For
    incremental tables, rows with a time below the mark in force before their
    batch are dropped. Tables with merge keys take each kept row into its key
    (tab, cat01, area, time), the latest batch winning and the tie-break
    columns ranking rows of one batch; tables without merge keys hold the kept
    rows of their last batch. ``target`` is the current content (observation
    columns plus ``table_name``); a landed row never replaces a row from a
    later batch, so a batch delivered again changes nothing, with merge keys or without. Rows already
    loaded from a batch that continues in ``cells`` compete with its new rows
    by the same ranking. ``marks`` are precomputed ``batch_marks``. ``cells`` may
    lack the columns that rank last; the others' values stay the same.

    Returns the new content: observation columns, ``landed_at`` and
    ``table_name``, one row per key.
    """
    return latest_cells(*contending_cells(cells, specs, target, marks))


def merge_pages(contending: DataFrame, settled: DataFrame | None, pages: DataFrame, marks: DataFrame) -> DataFrame:
    """The tables after a load of landed batches (its ``contending_cells``) and then of
    ``pages``, decided together: the cells are dealt out and sorted once for both.
    ``pages`` holds one row per key, at or past the ``mark`` of its table."""
    if settled is not None:
        dated = settled.join(F.broadcast(marks), "stats_data_id", "left")  # one row per table
        recent = F.coalesce(F.col("time") >= F.col("mark"), F.lit(True))
        contending = contending.unionByName(dated.where(recent).select(contending.columns))
        settled = dated.where(~recent).select(contending.columns)
    return latest_cells(contending, settled, pages)


def contending_cells(cells: DataFrame, specs: DataFrame, target: DataFrame | None = None,
                     marks: DataFrame | None = None) -> tuple[DataFrame, DataFrame | None]:
    """The rows among which ``apply_landed_batches`` picks the winner of each key, and
    the rows of ``target`` that stay as they are (None without a target)."""
    cols = [c for c in schemas.OBSERVATION_CELLS.fieldNames() if c in cells.columns] + ["table_name"]
    configured = _configured(cells, specs)
    if marks is None:
        marks = batch_marks(cells, specs, target)
    if marks.columns != MARK_COLUMNS:
        marks = marks.select(MARK_COLUMNS)
    marks = _marks_side(marks)
    joined = configured.join(marks, ["stats_data_id", "landed_at"])
    kept = joined.where(~F.col("incremental") | (F.col("time") >= F.col("mark")))
    kept = kept.where(F.col("merged") | F.col("last_batch")).select(cols)
    if target is None:
        return kept, None
    # One row per configured table with landed rows.
    stored = target.groupBy("stats_data_id").agg(F.max("landed_at").alias("_stored_at"))
    arrived = (marks.groupBy("stats_data_id").agg(F.max("landed_at").alias("_arrived_at"), F.min("mark").alias("_open_from"))
               .join(configured_tables(specs).select("stats_data_id", "incremental", "merged").distinct(), "stats_data_id")
               .join(stored, "stats_data_id", "left")
               # A table without merge keys is replaced, unless it holds a later batch already.
               .withColumn("_older", ~F.col("merged") & F.coalesce(F.col("_arrived_at") < F.col("_stored_at"), F.lit(False))))
    kept = kept.join(F.broadcast(arrived.where("_older")), "stats_data_id", "left_anti")
    held = target.join(F.broadcast(arrived), "stats_data_id", "left")
    # No landed row is kept below the first mark, so earlier periods have no rivals.
    closed = F.col("merged") & F.coalesce("incremental", F.lit(True)) & (F.col("time") < F.col("_open_from"))
    settled = F.coalesce(F.col("merged").isNull() | F.col("_older") | closed, F.lit(False))
    rivals = held.where(~settled & (F.col("merged") | (F.col("landed_at") == F.col("_arrived_at"))))
    return kept.unionByName(rivals.select(cols)), held.where(settled).select(cols)


def replace_with_latest_batch(cells: DataFrame, specs: DataFrame) -> DataFrame:
    """Full refresh: per configured table, the rows of its latest landed batch
    exactly as landed (repeated rows stay)."""
    configured = _configured(cells, specs)
    latest = configured.groupBy("stats_data_id").agg(F.max("landed_at").alias("landed_at"))
    # One row per configured table, so the cells are never shuffled to meet them.
    return configured.join(F.broadcast(latest), ["stats_data_id", "landed_at"]).select(
        schemas.OBSERVATION_CELLS.fieldNames() + ["table_name"])


def merge_all_batches(cells: DataFrame, specs: DataFrame) -> DataFrame:
    """Merge every landed batch by key without a period cursor: per key the
    row of the latest landed_at, ranked by the tie-break columns. ``cells`` may
    lack the columns that rank last; the others' values stay the same."""
    return latest_cells(_configured(cells, specs).select(*cells.columns, "table_name"))
