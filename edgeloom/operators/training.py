"""Training-set preparation: manifest, rare-class removal, label encoding, split and batches.

Everything here is column arithmetic, aggregation and numbering; nothing goes
through Python.  Seeded choices use ``xxhash64(seed, path)`` so a rerun picks
the same rows on any cluster layout.  Per-class and global numbering use the
chunked running count of :mod:`edgeloom.operators.prefix`, so a class holding a
third of the corpus is still numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.operators.prefix import running_row_number

VAL_FRACTION_NUM, VAL_FRACTION_DEN = 1, 5    # 20 % validation
SPLIT_SEED = 42
BATCH_SIZE = 32
MIN_CLASS_ROWS = 2
# Leading run of the file name taken as its label when an underscore follows it.
NAME_LABEL = r"^([A-Za-z0-9-]+)_"


def is_manifest_file(path: Column) -> Column:
    """Corpus files of the manifest: paths ending in lower-case '.wav'."""
    return path.endswith(".wav")


def manifest_label(path: Column) -> Column:
    """The lower-cased leading ``[A-Za-z0-9-]+`` of the name when an underscore
    follows it, else the lower-cased parent folder name."""
    name = F.substring_index(path, "/", -1)
    folder = F.substring_index(F.regexp_extract(path, r"^(.*)/[^/]*$", 1), "/", -1)
    from_name = F.nullif(F.regexp_extract(name, NAME_LABEL, 1), F.lit(""))
    return F.lower(F.coalesce(from_name, folder))


def build_manifest(files: DataFrame) -> DataFrame:
    """Path and label of every file whose path ends in lower-case '.wav'."""
    path = F.col("path")
    return files.filter(is_manifest_file(path)).select("path", manifest_label(path).alias("label"))


def class_counts(manifest: DataFrame, min_rows: int = MIN_CLASS_ROWS) -> DataFrame:
    """Rows per label, keeping labels with at least ``min_rows`` rows."""
    return (manifest.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= min_rows))


def encode_labels(counts: DataFrame) -> DataFrame:
    """Dense ids in ascending code-point order of the label, and one-hot vectors.

    Runs over the class table (one row per class), so the unpartitioned window
    sees only as many rows as there are classes.
    """
    w = Window.orderBy("label")
    ranked = counts.select("label", (F.row_number().over(w) - 1).cast("int").alias("label_id"),
                           F.count(F.lit(1)).over(Window.partitionBy()).alias("_k"))
    one_hot = F.transform(F.sequence(F.lit(0), F.col("_k") - 1),
                          lambda i: F.when(i == F.col("label_id"), 1).otherwise(0).cast("tinyint"))
    return ranked.select("label", "label_id", one_hot.alias("one_hot"))


def split_quotas(classes: DataFrame) -> DataFrame:
    """Validation rows per class: ceil(n/5) in all, shared by largest remainder.

    Each class first gets floor(count/5); the rows still owed go one each to the
    classes with the largest remainder ``count mod 5``, ties to the smaller label.
    Integer arithmetic keeps the shares exact.  Input: label, label_id, n.
    """
    whole = Window.partitionBy()
    rem_order = Window.orderBy(F.col("_rem").desc(), F.col("label"))
    q = (classes
         .withColumn("_floor", F.floor(F.col("n") * VAL_FRACTION_NUM / VAL_FRACTION_DEN).cast("long"))
         .withColumn("_rem", (F.col("n") * VAL_FRACTION_NUM) % VAL_FRACTION_DEN)
         .withColumn("_total", F.sum("n").over(whole))
         .withColumn("_owed", F.ceil(F.col("_total") * VAL_FRACTION_NUM / VAL_FRACTION_DEN)
                     - F.sum("_floor").over(whole))
         .withColumn("_rank", F.row_number().over(rem_order)))
    extra = F.when((F.col("_rem") > 0) & (F.col("_rank") <= F.col("_owed")), 1).otherwise(0)
    return q.select("label", "label_id", "n", (F.col("_floor") + extra).cast("long").alias("n_val"))


def _seeded_hash(seed: int):
    return F.xxhash64(F.lit(seed), F.col("path"))


def stratified_split(manifest: DataFrame, quotas: DataFrame, seed: int = SPLIT_SEED, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each manifest row of a kept class with its label id and split ('train' or 'val').

    Within a class rows are ordered by a seeded hash of the path; the first
    ``n_val`` go to validation.  The quota table has one row per class; Spark
    broadcasts it when its measured size is under the broadcast threshold.  Columns to
    ``keep`` also order rows that share a path.
    """
    h = _seeded_hash(seed)
    rows = (manifest.join(quotas.select("label", "label_id", "n_val"), "label")
            .withColumn("_h", h))
    numbered = running_row_number(rows, ["label"], ["_h", "path", *keep], F.shiftright("_h", 48), "_pos")
    return numbered.select(
        *keep, "path", "label", "label_id",
        F.when(F.col("_pos") < F.col("n_val"), F.lit("val")).otherwise(F.lit("train")).alias("split"))


def split_thresholds(manifest: DataFrame, quotas: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Per kept class: label, label_id and the last (hash, path) that goes to validation.

    A row belongs to validation exactly when its (hash, path) is not after its
    class's threshold, so the split of any table holding ``path`` and ``label``
    can be decided row by row after joining this one-row-per-class table; wide
    rows such as audio never need to move.  Classes without validation rows
    have null thresholds.
    """
    h = _seeded_hash(seed)
    rows = (manifest.select("path", "label").join(quotas.select("label", "n_val"), "label")
            .withColumn("_h", h))
    numbered = running_row_number(rows, ["label"], ["_h", "path"], F.shiftright("_h", 48), "_pos")
    last = numbered.filter(F.col("_pos") == F.col("n_val") - 1).select(
        "label", F.col("_h").alias("val_hash"), F.col("path").alias("val_path"))
    return quotas.select("label", "label_id").join(last, "label", "left")


def split_of(label_thresholds: DataFrame, rows: DataFrame, seed: int = SPLIT_SEED, how: str = "inner") -> DataFrame:
    """``rows`` (with path and label) of kept classes, with label_id and split, decided per row.

    With ``how="left"`` all rows stay; those that are in no split have a null one.
    """
    h = _seeded_hash(seed)
    val = (F.col("val_hash").isNotNull()
           & ((h < F.col("val_hash")) | ((h == F.col("val_hash")) & (F.col("path") <= F.col("val_path")))))
    return (rows.join(label_thresholds, "label", how)
            .withColumn("split", F.when(is_manifest_file(F.col("path")) & F.col("label_id").isNotNull(),
                                        F.when(val, F.lit("val")).otherwise(F.lit("train"))))
            .drop("val_hash", "val_path"))


def batch_examples(split: DataFrame, seed: int = SPLIT_SEED, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Training rows in a seeded shuffled order: position as counter seed, and its batch.

    The global numbering runs per hash-range chunk; only the chunk totals meet
    in one window.
    """
    h = F.xxhash64(F.lit(seed), F.lit("batch"), F.col("path"))
    rows = split.filter(F.col("split") == "train").select("path").withColumn("_h", h)
    numbered = running_row_number(rows, [], ["_h", "path"], F.shiftright("_h", 44), "seed")
    return numbered.select("path", F.col("seed").cast("long"),
                           F.floor(F.col("seed") / batch_size).cast("int").alias("batch"))
