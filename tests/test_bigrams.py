"""Pairs of consecutive words in long stored sentences."""

import time

from symseries.operators import features as feat


def test_bigrams_of_a_long_sentence_take_linear_time(spark):
    # Made-up sentence; reading it anew for each pair took minutes.
    words = ["ABCDE", "EDCBA", "AAAAA"] * 4000
    files = spark.createDataFrame([(1, "train", 4, 5, 5, 0, " ".join(words)), (1, "train", 4, 5, 5, 1, "ABCDE"), (1, "train", 4, 5, 5, 2, None)],
                                  "dataset int, split string, w int, nb int, a int, row_idx long, sentence string")
    started = time.monotonic()
    found = {(r.row_idx, r.bigram): r.tf for r in feat.bigram_bags(files).collect()}
    assert found == {(0, "ABCDE EDCBA"): 4000, (0, "EDCBA AAAAA"): 4000, (0, "AAAAA ABCDE"): 3999}
    assert time.monotonic() - started < 60
