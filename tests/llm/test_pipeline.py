"""Each stage of the corpus pipeline on small rows, and all of them in a row."""

import random

import pytest

import corpus_pipeline

PLAIN = "the of and to in is that river stone cloud winter bread window garden letter house field".split()
SHARED = "this notice stands below very many of the texts here"


def prose(rng, n):
    return " ".join(rng.choice(PLAIN) + rng.choice(["", "", str(rng.randrange(50))]) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents made up for the test: good ones, poor and toxic ones, copies, benchmark passages and odd rows."""
    rng, folder = random.Random(21), tmp_path_factory.mktemp("corpus")
    item = prose(rng, 30)
    texts = {i: prose(rng, 90) + "." for i in range(300)}
    texts |= {i: f"{texts[i]}\n{SHARED}" for i in range(0, 40)}
    texts |= {i: texts[i].upper().replace(" ", "!! ") for i in range(100, 200)}  # poor
    texts |= {i: f"grumblewort {texts[i]} grumblewort" for i in range(200, 240)}  # an insult invented for the test
    texts |= {300: texts[50], 301: texts[51].replace("the", "THE"), 302: f"{prose(rng, 20)} {item} {prose(rng, 20)}"}
    rows = [(i, t, "en", "web", len(t)) for i, t in texts.items()] + [(400, None, None, None, None), (401, "", "en", "web", 0), (None, prose(rng, 90) + ".", "en", "web", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    labels = [(i, int(not 100 <= i < 200), int(200 <= i < 240)) for i in range(0, 300) if i % 4]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def stage(spark, corpus, function, docs=None):
    docs = spark.read.parquet(f"{corpus}/documents.parquet") if docs is None else docs
    out = function(spark, docs, corpus)
    return out, {r.doc_id: r for r in out.collect()}


def test_every_stage_takes_effect_and_keeps_the_rest(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    before = {r.doc_id: r for r in docs.collect()}

    out, good = stage(spark, corpus, corpus_pipeline.keep_good_documents)
    assert out.columns == docs.columns and {*range(100), *range(240, 303)} <= good.keys() and not good.keys() & {*range(100, 240)}

    out, lines = stage(spark, corpus, corpus_pipeline.drop_repeated_lines)
    assert out.columns == docs.columns and lines.keys() == before.keys()
    assert [i for i, r in lines.items() if SHARED in r.text] == [39] and all(r.n_chars == len(r.text) for r in lines.values())

    out, different = stage(spark, corpus, corpus_pipeline.drop_near_duplicates)
    assert out.columns == docs.columns and before.keys() - different.keys() == {300, 301, 401}

    out, clean = stage(spark, corpus, corpus_pipeline.drop_benchmark_passages)
    assert out.columns == docs.columns and before.keys() - clean.keys() == {302}

    _, encoded = stage(spark, corpus, corpus_pipeline.encode)
    assert encoded.keys() == before.keys() and all(r.exact for r in encoded.values())


def test_stages_in_a_row(spark, corpus):
    got = {r.doc_id for r in corpus_pipeline.run(spark, corpus).collect()}
    assert got & {*range(303)} == {*range(100), *range(240, 300)}


@pytest.mark.parametrize("name,function", corpus_pipeline.STAGES)
def test_no_documents(spark, corpus, name, function):
    nothing = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    assert stage(spark, corpus, function, nothing)[1] == {}
