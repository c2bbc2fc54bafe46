import pandas as pd

from edgeloom.operators import pretrigger


def test_a_detection_without_audio_in_its_window_stays_one_row(spark):
    # Made-up audio on both sides of the window before 3,000 ms, none inside; another second is half loud.
    detections = spark.createDataFrame([("d", 1, 3000, 2), ("d", 1, 5000, 2), ("d", 1, 9000, 1)],
                                       "device_id string, boot_id int, t_ms long, class_idx int")
    chunks = spark.createDataFrame([("d", 1, 31_000, [500] * 1000), ("d", 1, 48_000, [500] * 1600), ("d", 1, 72_000, [1000] * 8000)],
                                   "device_id string, boot_id int, start_sample long, samples array<smallint>")
    audio = pretrigger.capture_pretrigger(detections, chunks)
    assert sorted((r.t_ms, r.n_known, r.abs_mean) for r in audio.collect()) == [(3000, 0, 0), (5000, 8000, 500), (9000, 0, 0)]
    kept = pretrigger.gate_silence(detections, audio).collect()
    assert sorted(r.t_ms for r in kept) == [5000, 9000]  # the silent one of a target class stays


def test_audio_of_many_detections_comes_in_small_frames():
    detections = pd.DataFrame({"device_id": "d", "boot_id": 1, "t_ms": range(1000, 2000), "chunks": None})
    frames = list(pretrigger._assemble_batches(16_000)(iter([detections])))
    assert max(len(frame) for frame in frames) <= 256
    assert pd.concat(frames)["t_ms"].tolist() == list(range(1000, 2000))
