"""Label refinement from speech-recogniser word hypotheses.

A recogniser runs over three views of every clip (the whole clip, the clip
trimmed of silence, and overlapping windows) and reports words with
confidences.  These operators map the words onto the keywords ``on`` and
``off``, score each view, decide a label per view, fuse the views into one
label per clip, and turn the labels into a rename plan and a corrected
catalog.  Everything is a column expression, a group-by or a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Spellings the recogniser produces for each keyword.
ON_ALIASES = ["on", "one", "won", "awn", "hon", "on.", "on,", "on!"]
OFF_ALIASES = ["off", "of", "off.", "off,", "off!"]
# Near spellings: one edit away in the sense of a 0.8 similarity ratio.
ON_NEAR = "(?s)^(on|.on|o.n|on.)$"
OFF_NEAR = "(?s)^(of|ff|off|.off|o.ff|of.f|off.)$"

# Per-view decision thresholds, partial-word credits and the transcript hint.
OFF_MIN = 0.60
ON_MIN = 0.50
PARTIAL_ON = 0.53
PARTIAL_OFF = 0.50
TRANSCRIPT_ON = 0.55
# Relaxed thresholds when no view is labelled.
FALLBACK_OFF = 0.55
FALLBACK_ON = 0.48
# Single-pass refinement thresholds on the whole-clip view.
REFINE_ON = 0.40
REFINE_OFF = 0.45

VIEW_KEYS = ["clip_path", "view", "window_idx"]
VIEW_RANK = {"whole": 0, "trimmed": 1, "windowed": 2}


def canonical_token(word: Column) -> Column:
    """Strip white space, lower-case, then map aliases and near spellings onto on/off."""
    t = F.lower(F.regexp_replace(word, r"(?U)^\s+|\s+$", ""))
    return (F.when(t.isin(ON_ALIASES), F.lit("on"))
            .when(t.isin(OFF_ALIASES), F.lit("off"))
            .when(t.rlike(ON_NEAR), F.lit("on"))
            .when(t.rlike(OFF_NEAR), F.lit("off"))
            .otherwise(t))


def canonicalize_words(words: DataFrame) -> DataFrame:
    """One row per distinct word value with its token."""
    return words.select("word").distinct().withColumn("token", canonical_token(F.col("word")))


def file_name(path: Column) -> Column:
    """Last segment of a slash-separated path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def parent_dir(path: Column) -> Column:
    """Everything up to and including the last slash ('' when none)."""
    return F.regexp_extract(path, r"^(.*/)", 1)


def score_keywords(words: DataFrame) -> DataFrame:
    """Highest confidence per keyword for every view of every clip."""
    tok = canonical_token(F.col("word"))
    conf = F.coalesce(F.col("conf"), F.lit(0.0))
    final = F.col("is_final")
    hint = F.concat(F.lit(" "), F.lower("transcript"), F.lit(" ")).contains(" on ")

    def best(keyword: str, partial: float) -> Column:
        return F.greatest(
            F.lit(0.0),
            F.max(F.when(final & (tok == keyword), conf)),
            F.max(F.when(~final & (tok == keyword), F.lit(partial))))

    scored = words.groupBy(*VIEW_KEYS).agg(
        best("on", PARTIAL_ON).alias("on_score"),
        best("off", PARTIAL_OFF).alias("off_score"),
        F.max(hint).alias("_hint"))
    return scored.select(
        *VIEW_KEYS,
        F.when(F.col("_hint"), F.greatest("on_score", F.lit(TRANSCRIPT_ON)))
        .otherwise(F.col("on_score")).alias("on_score"),
        "off_score")


def decide(on: Column, off: Column, on_min: float, off_min: float) -> tuple[Column, Column]:
    """(label, conf): off when it passes and is at least on; else on when it passes."""
    label = (F.when((off >= off_min) & (off >= on), F.lit("off"))
             .when(on >= on_min, F.lit("on")))
    conf = (F.when(label == "off", off).when(label == "on", on).otherwise(F.lit(0.0)))
    return label, conf


def decide_labels(scores: DataFrame, off_min: float = OFF_MIN, on_min: float = ON_MIN) -> DataFrame:
    label, conf = decide(F.col("on_score"), F.col("off_score"), on_min, off_min)
    return scores.select(*VIEW_KEYS, label.alias("label"), conf.alias("conf"),
                         "on_score", "off_score")


def best_window(decisions: DataFrame) -> DataFrame:
    """Per clip: the labelled window with the highest conf (earliest on ties), and window maxima."""
    win = decisions.filter(F.col("view") == "windowed")
    labelled = F.when(F.col("label").isNotNull(),
                      F.struct("label", "conf", "window_idx"))
    order = F.when(F.col("label").isNotNull(),
                   F.struct(F.col("conf"), (-F.col("window_idx")).alias("w")))
    agg = win.groupBy("clip_path").agg(
        F.max_by(labelled, order).alias("_best"),
        F.max("on_score").alias("max_on"), F.max("off_score").alias("max_off"))
    return agg.select("clip_path", F.col("_best.window_idx").alias("best_idx"),
                      F.col("_best.label").alias("label"), F.col("_best.conf").alias("conf"),
                      "max_on", "max_off")


def fuse_decisions(decisions: DataFrame) -> DataFrame:
    """One label per clip from whole, trimmed and best-window decisions, else relaxed maxima."""
    views = (decisions.filter(F.col("view").isin("whole", "trimmed") & F.col("label").isNotNull())
             .select("clip_path", "view", "label", "conf"))
    windows = (best_window(decisions).filter(F.col("label").isNotNull())
               .select("clip_path", F.lit("windowed").alias("view"), "label", "conf"))
    rank = F.when(F.col("view") == "whole", 0).when(F.col("view") == "trimmed", 1).otherwise(2)
    cands = views.unionByName(windows).withColumn("_rank", rank)
    winner = cands.groupBy("clip_path").agg(F.max_by(
        F.struct("label", "conf", "view"), F.struct(F.col("conf"), (-F.col("_rank")).alias("r"))
    ).alias("_w"))
    maxima = decisions.groupBy("clip_path").agg(F.max("on_score").alias("_on"),
                                                 F.max("off_score").alias("_off"))
    fb_label, fb_conf = decide(F.col("_on"), F.col("_off"), FALLBACK_ON, FALLBACK_OFF)
    out = maxima.join(winner, "clip_path", "left")
    has = F.col("_w").isNotNull()
    return out.select(
        "clip_path",
        F.when(has, F.col("_w.label")).otherwise(fb_label).alias("label"),
        F.when(has, F.col("_w.conf")).otherwise(fb_conf).alias("conf"),
        F.when(has, F.col("_w.view")).otherwise(F.lit("fallback")).alias("source"))


def refine_labels(words: DataFrame, on_min: float = REFINE_ON, off_min: float = REFINE_OFF) -> DataFrame:
    """Single pass over final whole-clip words: best keyword, or 'unknown' with a best guess."""
    tok = canonical_token(F.col("word"))
    conf = F.coalesce(F.col("conf"), F.lit(0.0))
    cand = words.filter((F.col("view") == "whole") & F.col("is_final")).select(
        "clip_path", tok.alias("token"), conf.alias("c"), "pos").filter(F.col("token").isin("on", "off"))
    best = cand.groupBy("clip_path").agg(F.max_by(
        F.struct("token", "c"), F.struct(F.col("c"), (-F.col("pos")).alias("p"))).alias("_b"))
    clips = words.select("clip_path").distinct()
    out = clips.join(best, "clip_path", "left")
    token, c = F.col("_b.token"), F.col("_b.c")
    ok = ((token == "on") & (c >= on_min)) | ((token == "off") & (c >= off_min))
    return out.select("clip_path",
                      F.when(F.coalesce(ok, F.lit(False)), token).otherwise(F.lit("unknown")).alias("label"),
                      token.alias("best_guess"), F.coalesce(c, F.lit(0.0)).alias("conf"))


def is_unlabeled(path: Column) -> Column:
    """WAV files whose names start with 'unknown' in any case."""
    name = F.lower(file_name(path))
    return name.startswith("unknown") & name.endswith(".wav")


def select_unlabeled(files: DataFrame) -> DataFrame:
    """WAV files waiting for a label: names starting with 'unknown' in any case."""
    return files.filter(is_unlabeled(F.col("path"))).select("path", file_name(F.col("path")).alias("file_name"))


def plan_relabels(unlabeled: DataFrame, refined: DataFrame) -> DataFrame:
    """Old-to-new name and path of every unknown clip that refinement labelled on or off."""
    return plan_renames(unlabeled, refined.withColumnRenamed("clip_path", "path").filter(F.col("label").isin("on", "off")))


def plan_renames(unlabeled: DataFrame, labelled: DataFrame) -> DataFrame:
    """Old-to-new name and path of every unknown clip with a label in ``labelled`` (``path, label``)."""
    hit = unlabeled.join(labelled.filter(F.col("label").isNotNull()), "path")
    new_name = F.concat(F.col("label"), F.substring(F.col("file_name"), 8, 1 << 30))
    return hit.select(
        F.col("path").alias("original_path"), F.col("file_name").alias("original_name"),
        new_name.alias("new_name"),
        F.concat(parent_dir(F.col("path")), new_name).alias("new_path"),
        F.col("label").alias("refined_label"))


CATALOG_COLUMNS = ["device_id", "device_name", "file_name", "class_label", "content_type",
                   "sample_rate", "duration_ms", "file_path", "ingest_ts"]


def apply_relabels(catalog: DataFrame, plan: DataFrame) -> DataFrame:
    """Catalog with name, path and label corrected wherever file_name matches a plan row.

    When several plan rows share an original name, the smallest original path
    applies.  Adds ``_changed`` (the row matched the plan).
    """
    one = plan.groupBy("original_name").agg(F.min_by(
        F.struct("new_name", "refined_label"), F.col("original_path")).alias("_p"))
    joined = catalog.join(one, catalog.file_name == one.original_name, "left")
    hit = F.col("_p").isNotNull()
    return joined.select(
        "device_id", "device_name",
        F.when(hit, F.col("_p.new_name")).otherwise(F.col("file_name")).alias("file_name"),
        F.when(hit, F.col("_p.refined_label")).otherwise(F.col("class_label")).alias("class_label"),
        "content_type", "sample_rate", "duration_ms",
        F.when(hit, F.concat(parent_dir(F.col("file_path")), F.col("_p.new_name")))
        .otherwise(F.col("file_path")).alias("file_path"),
        "ingest_ts", hit.alias("_changed"))


def export_names(files: DataFrame, fused: DataFrame) -> DataFrame:
    """Target name label_<digits>.wav per labelled clip; repeats get _1, _2, ... in path order."""
    clips = files.select("path").join(
        fused.filter(F.col("label").isNotNull()).withColumnRenamed("clip_path", "path"), "path")
    stem = F.regexp_replace(file_name(F.col("path")), r"\.[^.]*$", "")
    digits = F.regexp_replace(stem, "[^0-9]", "")
    base = F.concat(F.col("label"), F.lit("_"),
                    F.when(digits == "", F.lit("0")).otherwise(digits))
    w = Window.partitionBy("_base").orderBy("path")
    named = clips.withColumn("_base", base).withColumn("_k", F.row_number().over(w) - 1)
    target = (F.when(F.col("_k") == 0, F.concat("_base", F.lit(".wav")))
              .otherwise(F.concat("_base", F.lit("_"), F.col("_k").cast("string"), F.lit(".wav"))))
    return named.select("path", "label", target.alias("target_name"))


def label_agreement(catalog: DataFrame, refined: DataFrame) -> DataFrame:
    """Catalog label against refined label, counted per pair over matching clips."""
    clips = refined.select(file_name(F.col("clip_path")).alias("file_name"),
                           F.col("label").alias("refined_label"))
    pairs = catalog.select("file_name", F.lower("class_label").alias("catalog_label")).join(
        clips, "file_name")
    return pairs.groupBy("catalog_label", "refined_label").agg(F.count("*").alias("n"))
