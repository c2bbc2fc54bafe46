"""edgeloom: Spark jobs for a fleet of keyword-spotting sensor boards.

The package turns raw gateway data (radio packets, classifier score streams,
audio, WAV corpora, sensor buffer files, profiler reports, operations logs)
into tables: detections, clips, catalogs, training sets, model profiles and
event summaries.  Every job is a DataFrame transformation that Spark plans and
distributes; Python runs only inside tasks, for decoding and signal kernels.

Layout:
    sources/    readers for the raw tables, files and buffer texts
    functions/  reusable column expressions and per-row kernels
    operators/  DataFrame -> DataFrame transformations, one module per domain
    plans/      query builders of (spark, data_dir) -> DataFrame, plus sinks
    streaming/  Structured Streaming versions of the stateful jobs
"""

__all__ = ["session"]
