"""The whole way from raw documents to packed sequences, on small tables made up for the tests."""

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def write_tables(spark, folder, documents, labels):
    rows = [(k, text, "en", "made up", len(text or "")) for k, text in documents]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")


def test_toxic_short_and_copied_documents_go_and_the_others_are_packed(spark, scratch):
    rng = random.Random(11)
    plain = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("ban", "dor", "fis", "gel", "hum", "nit")]

    def text(toxic):  # "grubbo..." stands for an insult
        words = [rng.choice(plain) for _ in range(60)]
        for place in rng.sample(range(60), 4 * toxic):
            words[place] = "grubbo" + rng.choice(["x", "yn", "zed"])
        return " ".join(words)

    documents = [(k, text(k % 5 == 0)) for k in range(300)]
    labels = [(k, 1, int(k % 5 == 0)) for k in range(300)]
    copies = [(1000 + k, documents[k][1] + " end") for k in (1, 2, 3)]
    odd = [(2000, None), (2001, ""), (2002, "too short"), documents[4], (1, text(False))]
    write_tables(spark, scratch, documents + copies + odd, labels)
    packed = corpus_pipeline.run(spark, scratch).toPandas()
    # The last odd row repeats an id with a text of its own, so both rows of that id stay.
    expected = [k for k in range(300) if k % 5] + [1]
    assert sorted(packed.doc_id) == sorted(expected)
    assert packed.groupby("sequence_id").length.sum().max() <= 2048


def test_tables_without_rows_or_labels(spark, scratch):
    write_tables(spark, f"{scratch}/none", [], [])
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
    words = " ".join(f"word{k}" for k in range(30))
    write_tables(spark, f"{scratch}/unlabelled", [(1, words), (2, words), (3, None)], [])
    assert [r.doc_id for r in corpus_pipeline.run(spark, f"{scratch}/unlabelled").collect()] == [1]
