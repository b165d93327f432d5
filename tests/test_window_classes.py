from symseries.streaming.window_words import classify_windows


def test_a_common_word_meets_one_device(spark):
    # Made-up devices that all have the same word: each window is joined with the nearest one only.
    windows = spark.createDataFrame([(1, "a", i, "AB") for i in range(50)], "device_id long, channel string, word_idx long, word string")
    bags = spark.createDataFrame([("m", i, f"c{i}", "a:AB", 0.5 if i in (7, 9) else 0.25) for i in range(2, 42)],
                                 "model string, device_id long, condition string, term string, weight double")
    devices = spark.createDataFrame([(1, "m")], "device_id long, model string")
    found = classify_windows(windows, bags, devices).collect()
    assert {tuple(r) for r in found} == {(1, "a", i, "AB", 7, 1.0, "c7") for i in range(50)}
