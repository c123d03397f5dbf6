"""The corpus pipeline from documents to token ids, on a small made-up corpus."""

import random

import corpus_pipeline
from tickscope.llm import bpe
from tickscope.session import new_work_dir


def test_stages_remove_what_they_should_and_keep_the_rest(spark):
    """All texts are made up for the test, the marked words included."""
    rng = random.Random(5)
    usual = ["".join(rng.choice(["ta", "ro", "mi", "ke", "lu", "so", "ne", "pa"]) for _ in range(3)) for _ in range(400)]
    prose = lambda n=60: " ".join(rng.choice(usual) for _ in range(n))
    marked = lambda: " ".join(rng.choice(["grumblefex", "snarkwodge", "vilequib"]) if i % 6 == 0 else w
                              for i, w in enumerate(prose().split()))
    learned = [(i, marked() if i % 4 == 0 else prose(), int(i % 4 == 0)) for i in range(200)]
    item, line, copied = prose(30), prose(25), prose(2000)
    new = {1000: marked(), 1001: f"{prose()}\n{line}", 1002: f"{prose()}\n{line}", 1003: copied, 1004: copied + " end",
           1005: f"{prose()} {item} {prose()}", 1006: None, 1007: "", 1008: prose(3000)}
    folder = new_work_dir(spark, "made-up")
    documents = [(i, t) for i, t, _ in learned] + list(new.items())
    spark.createDataFrame(documents, "doc_id long, text string").selectExpr(
        "*", "'en' lang", "'made up' source", "length(text) n_chars").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, toxic) for i, _, toxic in learned], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert {i for i in got if i >= 1000} == {1001, 1002, 1003, 1006, 1008}
    clean = {i for i, _, toxic in learned if not toxic}
    assert len(got.keys() & clean) >= 0.95 * len(clean) and len(got.keys() & ({i for i, *_ in learned} - clean)) <= 5
    encoded = spark.createDataFrame([(i, got[i].ids) for i in (1001, 1002, 1008)], "doc_id long, ids array<int>")
    texts = {r.doc_id: r.text for r in bpe.decode_documents(encoded, bpe.read_ranks(bpe.default_rank_file())).collect()}
    assert texts[1001] == new[1001] and texts[1008] == new[1008] and line not in texts[1002]
