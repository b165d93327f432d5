import os
import tempfile


from symseries.plans import words
from symseries.sources import csv as C
from symseries.sources import csv_lines
from symseries.sources import tables


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_csv_layouts_read_like_tables(spark):
    # Made-up files in the original CSV layouts: blank first header cell, integer labels,
    # series of different lengths, a missing value, a sentence with a tab.
    root = tempfile.mkdtemp(prefix="csv-layouts-")
    _write(root, "dataset1/train_normalized.csv", ",0,1,2,3\n0,1.0,2.0,3.0,4.0\n1,5.0,,7.0,8.0\n")
    _write(root, "dataset2/test_normalized.csv", ",0,1,2,3,4,5\n0,1,2,3,4,5,6\n")
    _write(root, "dataset1/train_labels.csv", ",0\n0,1\n1,2\n")
    _write(root, "dataset1/train_sax_w4_nb5_v5.csv", ",0\n0,ABCDE\tBCDEA\n1,\n")
    _write(root, "SAX/dataset1_train_sax_w4_nb5_v5.csv", ",0,1\n0,ABCDE,BCDEA\n1,,\n")
    _write(root, "test_output/results_dataset1_kNN_w4_nb5_a5_s0101.00_e0101.02.csv", "1.0\n2.0\n2.0\n")

    series = C.read_series_csv(spark, [os.path.join(root, "dataset*/*_normalized.csv")])
    canon = {(r.dataset, r.split, r.row_idx): (r.length, r["values"])
             for r in tables.series_from_wide(series).collect()}
    assert canon[(1, "train", 0)] == (4, [1.0, 2.0, 3.0, 4.0])
    assert canon[(1, "train", 1)] == (4, [5.0, None, 7.0, 8.0])
    assert canon[(2, "test", 0)][0] == 6

    labels = tables.clean_labels(C.read_labels_csv(spark, os.path.join(root, "dataset1/train_labels.csv")))
    assert sorted((r.row_idx, r.label) for r in labels.collect()) == [(0, 1.0), (1, 2.0)]

    sent = C.read_sentences_csv(spark, os.path.join(root, "dataset1/train_sax_w4_nb5_v5.csv")).collect()
    assert {r.source_file for r in sent} == {"dataset1/train_sax_w4_nb5_v5.csv"}
    assert sorted((r.row_idx, r.sentence) for r in sent) == [(0, "ABCDE\tBCDEA"), (1, None)]

    grid = C.read_word_grid_csv(spark, os.path.join(root, "SAX/*.csv")).orderBy("row_idx").collect()
    assert (grid[0].w00, grid[0].w01, grid[0].asDict().get("w02")) == ("ABCDE", "BCDEA", None)

    preds = C.read_predictions_csv(spark, os.path.join(root, "test_output/*.csv")).orderBy("line_no").collect()
    assert [(r.line_no, r.prediction) for r in preds] == [(1, 1.0), (2, 2.0), (3, 2.0)]
    assert preds[0].source_file.startswith("test_output/results_dataset1_kNN")


def test_csv_table_round_trip(spark, sf0001):
    out = tempfile.mkdtemp(prefix="csv-round-trip-")
    sent = tables.read(spark, sf0001, "sax_sentences")
    C.write_table_csv(sent, os.path.join(out, "t"), ["source_file"])
    back = spark.read.option("header", True).schema("row_idx bigint, sentence string, source_file string") \
        .csv(os.path.join(out, "t"))
    assert back.select("source_file", "row_idx", "sentence").exceptAll(sent).count() == 0
    assert sent.exceptAll(back.select("source_file", "row_idx", "sentence")).count() == 0


def test_long_series_keep_all_their_points(spark):
    root = tempfile.mkdtemp(prefix="csv-long-")
    values = [i / 8 for i in range(460)]
    _write(root, "dataset2/train_normalized.csv", "," + ",".join(map(str, range(460))) + "\n0," + ",".join(map(str, values)) + "\n")
    _write(root, "dataset1/train_normalized.csv", ",0,1\n0,1,2\n")
    rows = tables.series_from_wide(C.read_series_csv(spark, f"{root}/dataset*/*.csv")).collect()
    assert {r.dataset: r["values"] for r in rows} == {1: [1.0, 2.0], 2: values}


def test_lines_load_by_their_own_header(spark):
    # Made-up files: two widths, Windows line ends, quotes, broken lines and files of no table.
    files = {
        "dataset1/train_normalized.csv": ",0,1,2\n0,1.5,nan,-INF\n1,2\n1,2\n\nrow2,1,2,3\n3,1,2,3,4\n4,1,err,3\n5,,1e3,.5",
        "dataset2/test_normalized.csv": "," + ",".join(map(str, range(460))) + "\r\n7," + ",".join(["0.25"] * 460) + "\r\n",
        "dataset1/train_labels.csv": ",0\n0,1\n1,\n9999999999999999999,1\n",
        "dataset1/test_sax_w4_nb5_v5.csv": ',0\r\n0,"ABCDE  BCDEA"\r\n1,\r\n',
        "SAX/dataset1_train_sax_w4_nb5_v5.csv": ",0,1\n0,ABCDE,\n1,A,B,C\n",
        "test_output/results_dataset1_kNN.csv": "1.0\nx\n2\n",
        "dataset1/notes.txt": "1,2\n3,4\n",
        "dataset1/train_labels.csv.bak": ",0\n0,1\n",
    }
    root = tempfile.mkdtemp(prefix="csv-lines-")
    for name, text in files.items():
        _write(root, name, text)
    lines = csv_lines.read_lines(spark, root)
    assert {(r.source_file, r.line_no): r.text.removesuffix("\r") for r in lines.collect()} == {
        (name, i + 1): line.removesuffix("\r") for name, text in files.items() for i, line in enumerate(text.removesuffix("\n").split("\n"))}
    parsed = csv_lines.parse_lines(lines).collect()
    broken = {(r.source_file.split("/")[1][:12], r.line_no): r.reason for r in parsed if r.reason}
    assert broken == {("train_normal", 6): "index", ("train_normal", 7): "too many fields", ("train_normal", 8): "number",
                      ("train_labels", 4): "index", ("dataset1_tra", 3): "too many fields", ("results_data", 2): "number"}
    sound = {(r.source_file, r.line_no): (r.table_name, r.row_idx, r.numbers, r.texts) for r in parsed if not r.reason}
    first = sound.pop(("dataset1/train_normalized.csv", 2))
    assert first[2][0] == 1.5 and first[2][1] != first[2][1] and first[2][2] == float("-inf")
    assert sound == {
        ("dataset1/train_normalized.csv", 3): ("series_wide", 1, [2.0, None, None], None),
        ("dataset1/train_normalized.csv", 4): ("series_wide", 1, [2.0, None, None], None),
        ("dataset1/train_normalized.csv", 9): ("series_wide", 5, [None, 1000.0, 0.5], None),
        ("dataset2/test_normalized.csv", 2): ("series_wide", 7, [0.25] * 460, None),
        ("dataset1/train_labels.csv", 2): ("series_labels", 0, [1.0], None), ("dataset1/train_labels.csv", 3): ("series_labels", 1, [None], None),
        ("dataset1/test_sax_w4_nb5_v5.csv", 2): ("sax_sentences", 0, None, ["ABCDE  BCDEA"]),
        ("dataset1/test_sax_w4_nb5_v5.csv", 3): ("sax_sentences", 1, None, [None]),
        ("SAX/dataset1_train_sax_w4_nb5_v5.csv", 2): ("sax_word_grid", 0, None, ["ABCDE", None]),
        ("test_output/results_dataset1_kNN.csv", 1): ("prediction_files", 1, [1.0], None),
        ("test_output/results_dataset1_kNN.csv", 3): ("prediction_files", 3, [2.0], None),
    }
