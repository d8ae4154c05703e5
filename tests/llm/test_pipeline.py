"""The whole pipeline on made-up documents: what each stage must drop and keep."""

import random

import corpus_pipeline


def test_pipeline(spark, scratch):
    rng = random.Random(8)

    def prose(n):
        words = ["".join(rng.choices("abcdefghij", k=rng.randrange(3, 8))) for _ in range(n)]
        return " ".join("the" if k % 5 == 0 else w for k, w in enumerate(words))

    item = prose(30)
    rows = [(k, f"menu of this site\n{prose(80)}", "en", "site", 0) for k in range(30)]
    rows += [(50, rows[3][1] + " more", "en", "site", 0), (51, prose(60) + " " + item, "en", "site", 0)]
    rows += [(52, "## " * 80, "en", "site", 0), (53, None, None, None, None), (54, prose(9000), "en", "other", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in got} == {*range(30), 54}
    assert all(len(r.ids) == 4 * r.length for r in got)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    plain = corpus_pipeline.own_lines(spark, docs, scratch)
    assert plain.columns == docs.columns
    assert all("menu" not in r.text and r.n_chars == len(r.text) for r in plain.filter("doc_id < 30").collect())
