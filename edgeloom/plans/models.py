"""Queries that prepare training clips, fit and distil the keyword classifier, and use it.

All of them start from the stratified split of the WAV corpus and the decoded
16 kHz clips.  Fitted models are saved under a fresh folder of the session's
shared checkpoint folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators import audio, classifier as clf, convnet, packets, training as train_ops
from edgeloom.operators import recognize as rec
from edgeloom.operators import words
from edgeloom.plans import labels
from edgeloom.session import ensure_shared_dir, work_dir
from edgeloom.sources.tables import read_table

RESAMPLE = [audio.step_decode, audio.step_resample]
CONDITION = RESAMPLE + [audio.step_loudness]


def _clips(spark: SparkSession, data_dir: str, steps=RESAMPLE, any_case: bool = False) -> DataFrame:
    files = read_table(spark, data_dir, "audio_files").select("path", "content")
    wav = audio.wav_rows(files) if any_case else files.filter(F.col("path").endswith(".wav"))
    return audio.apply_steps(wav, steps)


def _labelled_files(spark: SparkSession, data_dir: str, every_wav: bool = False) -> tuple[DataFrame, DataFrame]:
    """Manifest files with their content, label, label_id and split, and the class ids.

    With ``every_wav``, also the WAV files that are in no split: rare classes and names ending in '.WAV'.

    The split is decided per row against a one-row-per-class threshold table,
    so the content column stays where it was read.
    """
    files = read_table(spark, data_dir, "audio_files").select("path", "content")
    manifest = train_ops.build_manifest(files.select("path"))
    if manifest.isEmpty():
        raise ValueError(f"no WAV file found under {data_dir}")
    counts = train_ops.class_counts(manifest)
    ids = train_ops.encode_labels(counts).select("label", "label_id")
    quotas = train_ops.split_quotas(counts.join(ids, "label"))
    # One row per class: written once so the class statistics are not re-derived
    # from the file listing by every later use.
    ensure_shared_dir(spark)
    thresholds = train_ops.split_thresholds(manifest, quotas).checkpoint(eager=True)
    chosen = audio.wav_rows(files) if every_wav else files.filter(train_ops.is_manifest_file(F.col("path")))
    labelled = chosen.withColumn("label", train_ops.manifest_label(F.col("path")))
    return train_ops.split_of(thresholds, labelled, how="left" if every_wav else "inner"), ids


def _features(spark: SparkSession, data_dir: str, augment_train: bool) -> tuple[DataFrame, DataFrame]:
    files, ids = _labelled_files(spark, data_dir)
    return clf.clip_features(files, augment_train), ids


def prepare_waveforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared waveform of every split clip: one second of silence, then one second of the clip."""
    files, _ = _labelled_files(spark, data_dir)
    return clf.clip_waveforms(files).select("path", "label", "split", "ok", "waveform")


def augment_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training clip with seeded stretch, gain and noise applied, and what was drawn for it."""
    files, _ = _labelled_files(spark, data_dir)
    return clf.clip_waveforms(files.filter(F.col("split") == "train"), augment_train=True).select(
        "path", "label", "ok", "waveform", "stretch", "gain_db", "snr_db")


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """int8 log filterbank spectrogram (99 x 68) of every split clip; zeros on failure."""
    feats, _ = _features(spark, data_dir, augment_train=False)
    return feats.select("path", "label", "label_id", "split", "ok", "n_frames",
                        F.lit(68).alias("n_channels"), "spectrogram")


def _training_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, int]:
    """Cached rows with augmented training clips, the class ids, and their number."""
    feats, ids = _features(spark, data_dir, augment_train=True)
    return clf.cached_training_table(feats), ids, ids.count()


def _fit(spark: SparkSession, data_dir: str):
    rows, ids, n_classes = _training_rows(spark, data_dir)
    train = rows.filter(F.col("split") == "train").withColumn("target", clf.hard_target(n_classes))
    return convnet.fit_network(train, n_classes), rows, ids


def _release(result: DataFrame, rows: DataFrame) -> DataFrame:
    """Write the result once to the shared folder, then drop the cached training rows.

    The results are per class or per clip, far smaller than the feature table,
    so nothing stays cached in the session after the query is built.
    """
    ensure_shared_dir(result.sparkSession)
    out = result.checkpoint(eager=True)
    rows.unpersist()
    return out


def train_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the keyword classifier on the training split; per class, validation hits."""
    model, rows, _ = _fit(spark, data_dir)
    convnet.save_network(spark, model, model_dir or os.path.join(work_dir(spark, "keyword_model"), "model"))
    pred = clf.predictions(model, rows.filter(F.col("split") == "val"))
    return _release(clf.per_class_accuracy(pred).select("label", "label_id", "n_val", "n_correct"),
                    rows)


def evaluate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction counts per (label, predicted label) on the validation split."""
    model, rows, ids = _fit(spark, data_dir)
    pred = clf.predictions(model, rows.filter(F.col("split") == "val"))
    return _release(clf.confusion(pred, ids), rows)


def distill_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: validation hits of the teacher and of the distilled student, and their agreement."""
    rows, _, n_classes = _training_rows(spark, data_dir)
    train = rows.filter(F.col("split") == "train")
    teacher = convnet.fit_network(train.withColumn("target", clf.hard_target(n_classes)), n_classes, n_filters=32)
    soft = clf.soft_targets(clf.predictions(teacher, train))
    student = convnet.fit_network(soft.withColumn("target", clf.blended_target(n_classes)), n_classes, n_filters=8)
    val = rows.filter(F.col("split") == "val")
    t_pred = clf.predictions(teacher, val).select("path", F.col("predicted_id").alias("t_id"))
    s_pred = clf.predictions(student, val).select("path", "label", "label_id",
                                                  F.col("predicted_id").alias("s_id"))
    both = s_pred.join(t_pred, "path")
    return _release(both.groupBy("label", "label_id")
                    .agg(F.count(F.lit(1)).alias("n_val"),
                         F.count(F.when(F.col("t_id") == F.col("label_id"), 1)).alias("teacher_correct"),
                         F.count(F.when(F.col("s_id") == F.col("label_id"), 1)).alias("student_correct"),
                         F.count(F.when(F.col("s_id") == F.col("t_id"), 1)).alias("agree")), rows)


def score_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per WAV file: int8 class scores of its unaugmented clip, the input of the on-device smoother.

    A file that took no part in the training has a null ``split``.
    """
    model, rows, _ = _fit(spark, data_dir)
    files, _ = _labelled_files(spark, data_dir, every_wav=True)
    pred = clf.int8_scores(clf.predictions(model, clf.clip_features(files)))
    return _release(pred.select("path", "label", "split", "scores",
                                F.col("predicted_id").alias("top_class")), rows)


def backtest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a newly trained classifier labels the clips that devices sent, by the label that the device gave.

    Each clip is prepared like a training clip, seeded by its own samples, so equal clips get equal labels.
    """
    model, rows, ids = _fit(spark, data_dir)
    tagged = packets.tag_packets(read_table(spark, data_dir, "packets"), read_table(spark, data_dir, "class_vocab"))
    clips = packets.fold_segments(packets.segment_tagged(tagged)).filter(F.col("local_idx") >= 0)
    header = F.lit(packets.wav_header(packets.CLIP_BYTES))
    files = clips.select(F.sha2("pcm", 256).alias("path"), "label", F.lit(None).cast("int").alias("label_id"),
                         F.lit(None).cast("string").alias("split"), F.concat(header, "pcm").alias("content"))
    counts = clf.confusion(clf.predictions(model, clf.clip_features(files)), ids)
    return _release(counts.select(F.col("label").alias("device_label"), F.col("predicted").alias("model_label"), "n"), rows)


def _sounds(files: DataFrame) -> DataFrame:
    """``path, content, sound, decodes``: files with equal samples and rate have the same ``sound``."""
    clips = audio.apply_steps(files.withColumn("file", F.col("content")), [audio.step_decode], keep=(("path", "string"), ("file", "binary")))
    return clips.select("path", F.col("file").alias("content"), F.sha2(F.concat(F.col("sample_rate").cast("string"), F.lit(" "), "pcm"), 256).alias("sound"),
                        F.col("error").isNull().alias("decodes"))


def label_unknown_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most probable class of every clip still named unknown, by a network fitted to all clips that have a label.

    It knows the classes with at least two clips that decode. Clips that don't decode get no label and confidence 0, and so
    do all clips if there is no class. Clips that sound the same get the same label and confidence.
    """
    files = read_table(spark, data_dir, "audio_files").select("path", "content")
    path, no_id = F.col("path"), F.lit(None).cast("int").alias("label_id")
    labelled = _sounds(files.filter(train_ops.is_manifest_file(path) & ~words.is_unlabeled(path))).filter("decodes")
    ensure_shared_dir(spark)
    examples = clf.clip_features(labelled.select("path", "content", train_ops.manifest_label(path).alias("label"), no_id, F.lit("train").alias("split")),
                                 augment_train=True).drop("label_id").checkpoint()
    ids = train_ops.encode_labels(train_ops.class_counts(examples)).select("label", "label_id")
    n_classes = ids.count()
    unknown = files.filter(words.is_unlabeled(path))
    if not n_classes:
        return unknown.select("path", F.lit(None).cast("string").alias("label"), F.lit(0.0).alias("conf"))
    rows = clf.cached_training_table(examples.join(ids, "label"))
    net = convnet.fit_network(rows.withColumn("target", clf.hard_target(n_classes)), n_classes)
    heard = clf.clip_features(_sounds(unknown).select("path", "content", "sound", F.lit(None).cast("string").alias("label"), no_id,
                                                      F.when(F.col("decodes"), "unknown").alias("split")), seed_by="sound")
    named = clf.predictions(net, heard).drop("label", "label_id").join(ids.withColumnRenamed("label_id", "predicted_id"), "predicted_id")
    decodes = F.col("split").isNotNull()
    # Sums of floats differ in their last digits with the batch that a clip is in.
    conf = F.when(decodes, F.round(F.array_max("probs"), 6)).otherwise(0.0)
    return _release(named.select("path", F.when(decodes, F.col("label")).alias("label"), conf.alias("conf")), rows)


def write_sound_labels(spark: SparkSession, data_dir: str, out_dir: str, rename: bool = False) -> dict:
    """Write the plan that names unknown clips by their sound; with ``rename``, also copy the files and correct the catalog."""
    files = read_table(spark, data_dir, "audio_files")
    plan = words.plan_renames(words.select_unlabeled(files), label_unknown_clips(spark, data_dir))
    if rename:
        return labels.run_refinement(spark, data_dir, out_dir, plan)
    plan_dir = os.path.join(out_dir, "relabel_plan", uuid.uuid4().hex)
    plan.write.parquet(plan_dir)
    return {"plan": plan_dir}


def _training_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared audio of every file whose class, by its corrected label, is kept; training clips are augmented."""
    files = read_table(spark, data_dir, "audio_files")
    plan = labels.plan_relabels(spark, data_dir).select(F.col("original_path").alias("original"), "new_path")
    named = (files.select(F.col("path").alias("original")).join(plan, "original", "left")
             .select("original", F.coalesce("new_path", "original").alias("path"))
             .filter(train_ops.is_manifest_file(F.col("path"))).withColumn("label", train_ops.manifest_label(F.col("path"))))
    counts = train_ops.class_counts(named)
    quotas = train_ops.split_quotas(counts.join(train_ops.encode_labels(counts).select("label", "label_id"), "label"))
    split = train_ops.stratified_split(named, quotas, keep=("original",)).select(F.col("original").alias("path"), "label", "label_id", "split")
    return clf.clip_waveforms(files.select("path", "content").join(split, "path"), augment_train=True)


def build_training_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-ready audio of all field recordings: corrected labels, split, prepared and augmented waveforms.

    Files that a refined label renames count under their new path; those whose paths become equal all stay.
    """
    return _training_audio(spark, data_dir).select("path", "label", "label_id", "split", "waveform")


def write_training_audio(spark: SparkSession, data_dir: str, out_dir: str, failures_dir: str, split: str | None = None) -> None:
    """Write the examples as a table by split, and append the paths of clips that do not decode to a table of their own.

    With ``split``, only that one is built and replaced; the other stays as it is.
    """
    ensure_shared_dir(spark)
    clips = _training_audio(spark, data_dir)
    if split is not None:
        clips = clips.filter(F.col("split") == split)
    clips = clips.checkpoint()
    (clips.select("path", "label", "label_id", "waveform", "split").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("split").parquet(out_dir))
    failed = clips.filter(~F.col("ok")).select("path", "label", "split", F.current_timestamp().alias("found_at"))
    failed.write.mode("append").parquet(failures_dir)


def recognize_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word hypotheses of every WAV clip's whole, trimmed and windowed views.

    The recogniser is the keyword classifier fitted on the training split; the
    small network travels to the tasks with the function.
    """
    model, rows, ids = _fit(spark, data_dir)
    rows.unpersist()
    names = {r["label_id"]: r["label"] for r in ids.collect()}
    words_of = [names[i] for i in range(len(names))]
    clips = audio.decoded(_clips(spark, data_dir, CONDITION, any_case=True))
    return rec.recognize_views(clips, rec.classifier_recognizer(model.probabilities, words_of))


def recognize_and_fuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classify-and-rename chain on fresh recogniser output, next to the logged words' label.

    Hypotheses from :func:`recognize_clips` go through keyword scoring, per-view
    decisions and view fusion, exactly as the logged ``word_hypotheses`` do; each
    clip's fused label is set beside the label fused from the logged words.
    """
    fresh = words.fuse_decisions(words.decide_labels(words.score_keywords(
        recognize_clips(spark, data_dir))))
    logged = words.fuse_decisions(words.decide_labels(words.score_keywords(
        read_table(spark, data_dir, "word_hypotheses"))))
    both = fresh.alias("f").join(logged.alias("l"), "clip_path", "full")
    return both.select(
        "clip_path", F.col("f.label").alias("label"), F.col("f.conf").alias("conf"),
        F.col("f.source").alias("source"), F.col("l.label").alias("logged_label"),
        (F.col("f.label").eqNullSafe(F.col("l.label"))).alias("agree"))
