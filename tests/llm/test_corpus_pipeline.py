"""The pipeline's stages on small tables, each held against its own input."""

import random

import pyarrow.parquet as pq

import corpus_pipeline
from symseries.llm.columns import stored
from symseries.llm.decontaminate import normalized
from symseries.session import new_output_dir


def words(rng, n):
    return " ".join("".join(rng.choices("aeinorstu", k=rng.randint(2, 9))) for _ in range(n))


def test_decisions_take_effect(spark):
    rng = random.Random(9)
    item, line = words(rng, 30), words(rng, 20)
    texts = {i: words(rng, 120) for i in range(60)}
    texts |= {100: texts[3], 101: texts[4] + " end", 102: f"{texts[5]}\n{item}", 103: "too short", 104: None, 105: "#$% " * 300,
              106: f"{line}\n{words(rng, 90)}", 107: f"{line}\n{words(rng, 90)}"}
    folder = new_output_dir(spark, "pipeline-test")
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()] + [(None, words(rng, 90), None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(range(60)) | {106, 107, None} <= set(kept) and not {101, 102, 103, 104, 105} & set(kept)
    assert kept[106].text == texts[106] and kept[107].text == texts[107].split("\n")[1] and kept[107].n_chars == len(kept[107].text)
    encoded = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in encoded.select("doc_id").collect()} == set(kept) and encoded.where("not restored").count() == 0


def test_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    encoded = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in encoded.select("doc_id").distinct().collect()}
    items = [normalized(r["text"]) for r in pq.read_table(f"{folder}/benchmark.parquet").to_pylist()]
    texts = {r["doc_id"]: normalized(r["text"]) for r in pq.read_table(f"{folder}/documents.parquet").to_pylist()}
    assert len(kept) > 0.6 * len(texts)
    assert not [i for i in kept if any(item in texts[i] for item in items)]
