"""Device inventory from captured debug-adapter listings.

Gateways capture the text of their adapter listings in one of two formats:
bracketed lines ``-> 0 [ usb kit 440012345 KB2608A 127.0.0.1 ]`` or key-value
lines such as ``serialNumber = 123456`` and ``Part Number : KB4186C``.  Every
capture is split into numbered lines with ``posexplode`` and each line is
read with column functions; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIND_COLUMNS = ["capture_id", "gateway_id", "line_no", "pos", "kind", "serial", "connection", "board"]


def capture_lines(captures: DataFrame) -> DataFrame:
    """One row per line: capture_id, gateway_id, line_no (1-based), line (CR removed)."""
    return captures.select(
        "capture_id", "gateway_id",
        F.posexplode(F.split("text", "\n")).alias("idx", "raw")).select(
        "capture_id", "gateway_id", (F.col("idx") + 1).cast("int").alias("line_no"),
        F.regexp_replace("raw", "\r", "").alias("line"))


def _bracketed_words(line: Column) -> Column:
    """The words between the brackets that follow an arrow."""
    inside = F.substring_index(F.regexp_extract(line, r"->[^\[]*\[([^\]]*)\]", 1), "]", 1)
    return F.filter(F.split(inside, r"\s+"), lambda word: word != "")


def _named_value(line: Column, name: str) -> Column:
    """What stands after the first colon of a line that begins with ``name``, trimmed; else null."""
    label = F.trim(F.substring_index(line, ":", 1))
    value = F.btrim(F.substring(line, F.length(F.substring_index(line, ":", 1)) + 2, F.length(line)), F.lit(" \t"))
    return F.when(line.contains(":") & (label == name), value)


def device_finds(captures: DataFrame) -> DataFrame:
    """Adapters, stray device numbers and serial entries found in every capture.

    ``pos`` counts the finds of one kind in a line from 1. A number that an earlier adapter or number
    of its capture has is no find; a serial entry is one besides.
    """
    lines = capture_lines(captures).withColumn("words", _bracketed_words(F.col("line")))
    keys = ["capture_id", "gateway_id", "line_no"]
    is_adapter = (F.size("words") >= 4) & F.coalesce(F.get("words", F.lit(2)).rlike("^[0-9]{7,}$"), F.lit(False))
    adapter = F.array(F.struct(F.lit("adapter").alias("kind"), F.get("words", F.lit(2)).alias("serial"),
                               F.lower(F.get("words", F.lit(0))).alias("connection"), F.get("words", F.lit(3)).alias("board")))
    none = F.lit(None).cast("string")
    digits = F.filter(F.split("line", r"[^\p{L}\p{N}_]+"), lambda word: word.rlike("^[0-9]{7,12}$"))
    numbers = F.transform(digits, lambda word: F.struct(F.lit("number").alias("kind"), word.alias("serial"),
                                                        none.alias("connection"), none.alias("board")))
    devices = lines.select(*keys, F.posexplode(F.when(is_adapter, adapter).otherwise(numbers)).alias("place", "find"))
    seen = Window.partitionBy("capture_id", "find.serial").orderBy("line_no", "place")
    in_line = Window.partitionBy("capture_id", "line_no").orderBy("place")
    devices = (devices.withColumn("nth", F.row_number().over(seen))
               .filter((F.col("find.kind") == "adapter") | (F.col("nth") == 1))
               .select(*keys, F.row_number().over(in_line).alias("pos"), "find.*"))
    part = _first_value(lines, "Part Number", "board")
    serials = (lines.select(*keys, F.posexplode(F.regexp_extract_all("line", F.lit("serialNumber *= *([0-9]+)"), F.lit(1))).alias("place", "serial"))
               .join(part, "capture_id", "left")
               .select(*keys, (F.col("place") + 1).alias("pos"), F.lit("serial").alias("kind"), "serial",
                       none.alias("connection"), "board"))
    return devices.unionByName(serials).select(
        "capture_id", "gateway_id", "line_no", F.col("pos").cast("int"), "kind", "serial", "connection", "board")


# Name used for files whose gateway has no complete board identity.
GATEWAY_DEVICE_NAME = "gateway"


def _first_value(lines: DataFrame, name: str, column: str) -> DataFrame:
    """Per capture: the value of the first line that names ``name``."""
    value = _named_value(F.col("line"), name)
    return (lines.filter(value.isNotNull())
            .groupBy("capture_id").agg(F.min_by(value, "line_no").alias(column)))


def gateway_identity(captures: DataFrame) -> DataFrame:
    """Per gateway: part number and unique id of its newest capture that names both.

    One row per gateway, so the table stays as small as the fleet's gateway
    count and can be joined to any file table by gateway id.
    """
    lines = capture_lines(captures)
    found = (captures.select("capture_id", "gateway_id", "captured_at")
             .join(_first_value(lines, "Part Number", "part_number"), "capture_id")
             .join(_first_value(lines, "Unique ID", "unique_id"), "capture_id")
             .filter((F.col("part_number") != "") & (F.col("unique_id") != "")))
    return (found.groupBy("gateway_id")
            .agg(F.max_by(F.struct("part_number", "unique_id", "capture_id"),
                          F.struct("captured_at", "capture_id")).alias("id"))
            .select("gateway_id", "id.part_number", "id.unique_id"))


def attach_identity(files: DataFrame, identity: DataFrame, gateway: Column) -> DataFrame:
    """File rows with device_id and device_name from their gateway's board identity.

    Both the part number and the unique id must be known to use the board's
    identity; otherwise the gateway stands in for the device.
    """
    known = F.col("unique_id").isNotNull() & F.col("part_number").isNotNull()
    return (files.withColumn("gateway_id", gateway)
            .join(identity, "gateway_id", "left")
            .withColumn("device_id", F.when(known, F.col("unique_id")).otherwise(F.col("gateway_id")))
            .withColumn("device_name", F.when(known, F.col("part_number"))
                        .otherwise(F.lit(GATEWAY_DEVICE_NAME)))
            .withColumn("identity", F.when(known, F.lit("board")).otherwise(F.lit("gateway")))
            .drop("unique_id", "part_number"))
