"""Line removal against a plain loop over all documents in order, and against SQL."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from symseries.llm.line_dedup import REPEATED_LINES_SQL, LineRuns, document_line_dedup, drop_repeated_lines

SPACES = " \t\n\x0b\x0c\r"


def plain(rows):
    """Expected ``{(id, text): (kept, lines, dropped)}``."""
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))

    order = lambda r: float("inf") if r[0] is None else r[0]
    first = {}
    for r in sorted(rows, key=order):
        for line in (r[1] or "").split("\n"):
            first.setdefault(key(line), order(r))
    found = {}
    for r in rows:
        lines = (r[1] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == order(r)]
        found[r[0], r[1]] = "\n".join(kept), len(lines), len(lines) - len(kept)
    return found


def test_against_a_plain_loop(spark):
    rng = random.Random(3)
    pool = ["Line number %d is here" % i for i in range(40)] + ["short", "", "\tLINE number 7 is here \r", "Éa été très grand", "éA ÉTÉ très grand", "ÉA été TRÈS grand", "123456789", "1234567890", "\x1cline number 7 is here"]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 12)))) for i in range(200)]
    rows += [(300, None), (301, ""), (302, "\n\n"), (None, pool[0] + "\nonly rows without ids"), (None, "only rows without ids"), (5, "Another row of document 5"), (303, "\n".join(pool * 300))]
    rows += [rows[0]] * 3
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_lines string").repartition(6)
    wanted = plain(rows)
    for batches, fanout in ((1, 2), (5, 2), (7, 3)):
        out = drop_repeated_lines(df, batches=batches, fanout=fanout)
        assert out.columns == ["doc_id", "text", "n_lines", "_n_lines", "n_dropped"]
        found = out.collect()
        assert len(found) == len(rows)
        assert sorted((r.doc_id, *r[1:2], r._n_lines, r.n_dropped) for r in found if r.doc_id is not None) == \
            sorted((r[0], *wanted[r]) for r in rows if r[0] is not None)
        assert sorted(r.text for r in found if r.doc_id is None) == sorted(wanted[r][0] for r in rows if r[0] is None)
    assert drop_repeated_lines(df.limit(0)).count() == 0


def test_levels(spark):
    index = LineRuns(fanout=2)
    for i in range(7):
        index.add(spark.range(i * 10, i * 10 + 15).select(F.col("id").alias("hash1"), F.lit(0).cast("long").alias("hash2"), F.lit(i).cast("long").alias("id")))
    assert [len(level) for level in index.levels] == [1, 1, 1]
    assert sorted((r.hash1, r.first_id) for r in index.all().collect()) == [(h, max(0, (h - 5) // 10)) for h in range(75)]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_job_equals_sql(spark, data_root, size):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{data_root}/{size}/documents.parquet'")
    wanted = sorted(con.execute(REPEATED_LINES_SQL).fetchall())
    assert sorted(map(tuple, document_line_dedup(spark, f"{data_root}/{size}").collect())) == wanted
