"""The stages from documents to token ids."""

import os

import pyarrow as pa

import corpus_pipeline
from logweave.llm import pieces, quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_columns_and_take_effect(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs, columns = stage(spark, docs, tables), docs.dtypes
        assert docs.dtypes == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] > 0
    encoded = corpus_pipeline.run(spark, tables)
    assert encoded.filter("n_tokens > 0").count() > 0


def test_copies_of_four_fifths_are_near_duplicates(spark):
    """A copy cut to 82 % of its shingles goes, one cut to 78 % stays. All texts are made up."""
    rows = [(base + i, " ".join(f"w{base}x{k}" for k in range(n + 4)), "en", "s", 0) for base, cut in ((10, 82), (20, 78)) for i, n in enumerate((100, cut))]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [10, 20, 21]


def test_rows_with_repeated_and_null_ids_are_told_apart(spark):
    """Texts and credentials are made up."""
    texts = [" ".join(f"w{i}x{k}" for k in range(30)) for i in range(4)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in ((None, texts[0]), (None, texts[0]), (7, texts[1]), (7, texts[1]), (None, texts[2]), (7, texts[3]))], SCHEMA)
    assert sorted(r.text for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == texts

    secrets = [f"{'so ' * i}password=made{i}up then {i}" for i in range(6)]
    docs = spark.createDataFrame([(None if i % 2 else 7, t, "en", "s", len(t)) for i, t in enumerate(secrets)], SCHEMA)
    assert sorted(r.text for r in corpus_pipeline.redact_secrets(spark, docs, "").collect()) == sorted(f"{'so ' * i}[secret] then {i}" for i in range(6))

    docs = spark.createDataFrame([(None if i % 2 else 7, f"{i} two three", "en", "s", 0) for i in range(40)], SCHEMA)
    assert sorted(r.text for r in corpus_pipeline.repeat_to_weights(spark, docs, "").collect()) == sorted(f"{i} two three" for i in range(40))


def test_stages_on_clashing_columns_nulls_and_empty_tables(spark, data_root):
    """Further columns called like those that stages add pass through. Texts and credentials are made up."""
    tables = os.path.join(data_root, "sf0.001")
    more = "row_number int, copies int, copy int, span_list int, span_owner int, size int, component_id int"
    rows = [(1, None), (2, ""), (3, "password=madeup1 " + "far away " * 40), (None, None), (3, " ".join(f"w{k}" for k in range(90)))]
    docs = spark.createDataFrame([(i, t, None, "s", None, *range(7)) for i, t in rows], f"{SCHEMA}, {more}")
    for name, stage in corpus_pipeline.STAGES[:4]:
        found = stage(spark, docs, tables)
        assert found.columns == docs.columns
        assert {tuple(r)[5:] for r in found.collect()} <= {tuple(range(7))}
        kept = {r.text for r in found.collect()}
        if name == "quality_rules":
            assert None not in kept and "" not in kept
        elif name == "secret_scan":
            assert None in kept and "[secret] " + "far away " * 40 in kept
        elif name == "near_duplicates":
            assert kept == {t for _, t in rows} and found.count() == len(rows)
        assert stage(spark, docs.filter("false"), tables).count() == 0


def test_quality_rules_free_the_pieces_of_an_earlier_encoding(spark, monkeypatch):
    """A worker that encoded texts before may judge some next."""
    docs, tasks = spark.createDataFrame([(1, "a few words")], "doc_id long, text string"), []
    monkeypatch.setattr(type(docs), "mapInArrow", lambda df, task, schema: tasks.append(task))
    quality.keep_good(docs, quality.fit_quality([]))
    pieces.shared_table(lambda description: lambda found: [len(piece) for piece in found], "")
    assert pieces.shared_table.cache_info().currsize == 1
    list(tasks[0]([pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["a few words"]})]))
    assert pieces.shared_table.cache_info().currsize == 0
