"""Choice of a model for every attached board."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.inventory import device_finds


def attached_boards(captures: DataFrame) -> DataFrame:
    """``gateway_id, serial, board`` of the boards that each gateway's latest capture lists."""
    latest = (captures.groupBy("gateway_id").agg(F.max(F.struct("captured_at", "capture_id")).alias("_last"))
              .select(F.col("_last.capture_id").alias("capture_id")))
    finds = device_finds(captures.join(latest, "capture_id", "left_semi"))
    named = F.col("kind").isin("adapter", "serial") & (F.trim("board") != "")
    return finds.where(named).select("gateway_id", "serial", "board").distinct()


def _board_key(board: Column) -> Column:
    return F.lower(F.trim(board))


def best_champions(versions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per board type: the most accurate champion whose own run was profiled on it, then the smallest one."""
    champions = versions.where((F.col("alias") == "champion") & F.col("accuracy").isNotNull() & ~F.isnan("accuracy"))
    profiled = profiles.where((F.col("memory_kb") > 0) & F.col("board").isNotNull()).select("run_id", "memory_kb", "board")
    return (champions.join(profiled, "run_id").groupBy(_board_key(F.col("board")).alias("_board"))
            .agg(F.min_by(F.struct("registered_model", "version", "run_id"),
                          F.struct(-F.col("accuracy"), "memory_kb", "registered_model")).alias("_best")))


def plan_deployments(captures: DataFrame, versions: DataFrame, profiles: DataFrame) -> DataFrame:
    """The model for each attached board; null columns where no champion was profiled on its type."""
    boards = attached_boards(captures).withColumn("_board", _board_key(F.col("board")))
    return boards.join(best_champions(versions, profiles), "_board", "left").select("gateway_id", "serial", "board", "_best.*")
