"""Fields that sensors send and the readings table lacks: the column each one needs, and the records it recovers.

Works on the rejects of ``buffers.parse_buffer_files``. A new field gets no column if its name is empty or equals, ignoring
case, that of a reading or of another new field. A column holds doubles or booleans if all values are such, else text:
strings as they are, other values as JSON. A number beyond the range of a double becomes infinite.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edgeloom.functions.text import whole_text
from edgeloom.session import ensure_shared_dir
from edgeloom.sources.buffers import READING_KEYS, HugeNumber, check_record, compact_json, load_json, typed_values

_PARSED = ("file_id long, rec_idx int, fits boolean, ts_us long, device_id string, temperature double, humidity double, "
           "fields array<struct<field:string,kind:string,value:string>>")


def _described(name: str, value) -> dict:
    """A field with the column type that its value asks for; a null asks for none."""
    if value is None:
        return {"field": name, "kind": None, "value": None}
    if isinstance(value, str):
        return {"field": name, "kind": "string", "value": whole_text(value)}
    kind = "boolean" if isinstance(value, bool) else "double" if isinstance(value, (int, float, HugeNumber)) else "string"
    return {"field": name, "kind": kind, "value": compact_json(value)}


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for file_id, rec_idx, record in zip(batch["file_id"], batch["rec_idx"], batch["record"]):
            rec = load_json(record)
            old = {key: rec[key] for key in READING_KEYS if key in rec}
            new = {whole_text(key): value for key, value in rec.items() if key not in READING_KEYS}
            fits = check_record(old) is None
            rows.append((file_id, rec_idx, fits, *(typed_values(old) if fits else [None] * 4),
                         [_described(name, new[name]) for name in sorted(new)]))
        frame = pd.DataFrame(rows, columns=["file_id", "rec_idx", "fits", "ts_us", "device_id", "temperature", "humidity", "fields"])
        yield frame.astype({"ts_us": "Int64"})


def _records(rejects: DataFrame) -> DataFrame:
    """Rejected records with new fields; ``fits`` says whether their readings are right."""
    return rejects.where("reason = 'unknown_key'").select("file_id", "rec_idx", "record").mapInPandas(_parse, _PARSED)


def _patterns(records: DataFrame) -> DataFrame:
    """``pattern, fits, n, field, kind``: the fields of each combination that records have, and how many have it.

    Sensors of one kind send the same fields, so counting combinations first leaves little to shuffle.
    """
    ensure_shared_dir(records.sparkSession)
    kinds = F.transform("fields", lambda f: F.struct(f["field"].alias("field"), f["kind"].alias("kind")))
    counted = records.groupBy("fits", kinds.alias("kinds")).agg(F.count("*").alias("n"))
    counted = counted.withColumn("pattern", F.monotonically_increasing_id()).checkpoint()
    return counted.select("pattern", "fits", "n", F.inline("kinds"))


def _columns(patterns: DataFrame) -> DataFrame:
    """``field, type, n_records`` for each new field; one that can't have a column has no type."""
    found = patterns.groupBy("field").agg(F.sum("n").alias("n_records"), F.collect_set("kind").alias("kinds"))
    name = F.lower("field")
    free = (name != "") & ~name.isin(*READING_KEYS) & (F.count("*").over(Window.partitionBy(name)) == 1)
    kind = F.when(F.size("kinds") == 1, F.element_at("kinds", 1)).otherwise("string")
    return found.select("field", F.when(free, kind).alias("type"), "n_records")


def field_report(rejects: DataFrame) -> DataFrame:
    """``field, type, n_records, n_recovered``: a record is recovered if all its new fields have columns and its readings are right."""
    patterns = _patterns(_records(rejects))
    whole = F.bool_and(F.col("type").isNotNull()).over(Window.partitionBy("pattern"))
    judged = patterns.join(_columns(patterns), "field").withColumn("recovered", F.col("fits") & whole)
    return judged.groupBy("field", "type", "n_records").agg(F.sum(F.when(F.col("recovered"), F.col("n")).otherwise(0)).alias("n_recovered"))


def widened(rejects: DataFrame, table: StructType, reading_columns: list[str]) -> DataFrame:
    """The recovered readings with a column for each new field.

    Columns that ``table`` has beyond ``reading_columns`` keep their type, and a record with another kind of value isn't
    recovered. A field named like one of ``reading_columns`` gets an underscore behind its column's name. The names of all
    columns pass through the driver, as they do whenever a table is read.
    """
    records = _records(rejects)
    types = {row["field"]: row["type"] for row in _columns(_patterns(records)).where("type IS NOT NULL").collect()}
    names, taken = {}, {column.lower() for column in reading_columns}
    for field in sorted(types):
        name = field
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        names[field] = name
    present = {column.name: column.dataType.simpleString() for column in table}
    types = {field: present.get(names[field], kind) for field, kind in types.items()}
    if not types:
        return records.where("false").select("file_id", "rec_idx")
    allowed = F.create_map(*(F.lit(part) for pair in types.items() for part in pair))

    def fitting(field: Column) -> Column:
        kind = F.try_element_at(allowed, field["field"])
        return kind.isNotNull() & (field["kind"].isNull() | (kind == "string") | (kind == field["kind"]))

    values = F.map_from_arrays("fields.field", "fields.value")
    return (records.where(F.col("fits") & F.forall("fields", fitting)).withColumn("values", values)
            .select("file_id", "rec_idx", F.timestamp_micros("ts_us").alias("ts"), "device_id", "temperature", "humidity",
                    *(F.try_element_at("values", F.lit(field)).cast(kind).alias(names[field]) for field, kind in types.items())))
