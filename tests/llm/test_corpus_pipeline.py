"""Every stage of the corpus pipeline on small made-up tables, and the whole run."""

import pytest

import corpus_pipeline as pipeline

WORDS = "river stone lantern maple copper window garden thunder velvet orchid meadow falcon ember harbor willow saddle".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, size=60):
    return " ".join(f"{WORDS[(seed * 5 + i * (seed % 7 + 1)) % 16]}{(seed * 31 + i * i) % 97}" for i in range(size))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents 0 to 99 are clean but for every fifth, where "grumblefish" stands for an insult; then copies and shared passages."""
    folder = tmp_path_factory.mktemp("tables")
    texts = {i: prose(i) + (" you grumblefish" if i % 5 == 0 else "") for i in range(100)}
    passage, item = prose(500, 40), prose(600, 20)
    texts |= {100: texts[1], 101: texts[1] + " end", 102: prose(700) + " " + passage, 103: prose(701) + " " + passage,
              104: prose(702) + " " + item + " " + prose(703), 105: None, 106: ""}
    docs = spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t)) for i, t in texts.items()], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), docs, texts, passage, item


def kept(stage, spark, tables):
    found = stage(spark, tables[1], tables[0])
    assert found.columns == pipeline.COLUMNS
    return {r["doc_id"]: r for r in found.collect()}


def test_toxic_documents_go(spark, tables):
    assert set(kept(pipeline.drop_toxic, spark, tables)) == {i for i in tables[2] if i >= 100 or i % 5}


def test_one_of_each_group_of_copies_stays(spark, tables):
    assert set(kept(pipeline.drop_near_duplicates, spark, tables)) == set(tables[2]) - {100, 101}


def test_repeated_strings_are_cut(spark, tables):
    found = kept(pipeline.cut_repeated_strings, spark, tables)
    assert tables[3] in found[102]["text"] and found[102]["n_chars"] == len(tables[2][102])
    assert tables[3][5:-5] not in found[103]["text"] and found[103]["n_chars"] == len(found[103]["text"])
    assert 100 not in found and found[105]["text"] is None and found[7]["text"] == tables[2][7]


def test_benchmark_passages_are_cut(spark, tables):
    found = kept(pipeline.cut_benchmark_passages, spark, tables)
    assert set(found) == set(tables[2])
    assert tables[4].split()[3] not in found[104]["text"].split() and found[104]["n_chars"] == len(found[104]["text"])


def test_run_applies_all_stages(spark, tables):
    found = {r["doc_id"]: r for r in pipeline.run(spark, tables[0]).collect()}
    assert all(i % 5 for i in found if i < 100) and {1, 102, 103, 104} <= set(found) and not {100, 101} & set(found)
    assert found[1]["token_ids"]
    assert [name for name, _ in pipeline.STAGES] == ["toxicity", "near_duplicates", "repeated_strings", "decontamination", "encoding"]


def test_empty_documents(spark, tables):
    none = tables[1].where("false")
    for stage in (pipeline.drop_near_duplicates, pipeline.cut_repeated_strings, pipeline.cut_benchmark_passages, pipeline.encode):
        assert stage(spark, none, tables[0]).count() == 0
