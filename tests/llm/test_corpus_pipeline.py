"""All stages of the corpus pipeline, on small and odd rows.  Texts, benchmark passage and credentials are made up for the test."""

import os
import random

import corpus_pipeline
import pytest

from tillroll.llm import byte_bpe, corpus_jobs

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LETTERS = {"aa": "abcdefghijklm", "bb": "абвгдежзиклмн"}
SECRET = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"


def _prose(seed: int, words: int, lang: str = "aa") -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices(LETTERS[lang], k=chance.randint(2, 8))) for _ in range(words))


def _tables(spark, folder, texts, benchmark):
    """``texts``: id to (text, language)."""
    rows = [(i, text, lang, "src", None if text is None else len(text)) for i, (text, lang) in texts]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_every_stage_decides_as_it_should(spark, tmp_path):
    clean = [(i, (_prose(i, 60, lang), lang)) for i, lang in enumerate(["aa", "bb"] * 25)]
    passage = _prose(900, 40)
    near = _prose(0, 60).split()
    near[30] = "changed"
    odd = [
        (100, (_prose(0, 60), "aa")), (101, (" ".join(near), None)), (2, (_prose(2, 60), "aa")),  # a copy, a near copy, a repeated row
        (110, (None, "aa")), (111, ("", None)), (112, ("12 34 $$", "bb")),
        (120, (f"{_prose(901, 30)} {passage} {_prose(902, 30)}", "aa")),
        (130, (f'{_prose(903, 40)} token = "{SECRET}" {_prose(904, 10)}', "aa")),
        (140, (_prose(905, 60_000), None)),
    ]
    folder = _tables(spark, tmp_path, clean + odd, [(1, passage), (2, None)])
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder).checkpoint()
        kept[name] = sorted(row.doc_id for row in docs.select("doc_id").collect())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == before.columns
        if name == "secret_scan":
            texts = {row.doc_id: row for row in docs.collect()}
    everyone = [*range(50), 120, 130, 140]
    assert kept["language_id"] == sorted([*everyone, 2, 100, 101])
    assert kept["near_duplicates"] == everyone
    assert kept["benchmark_decontamination"] == kept["secret_scan"] == kept["byte_bpe"] == [i for i in everyone if i != 120]
    assert texts[140].lang == "aa" and SECRET not in texts[130].text and texts[130].n_chars == len(texts[130].text)
    assert all(texts[i].text == text for i, (text, _) in clean)
    ranks = byte_bpe.read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for row in docs.select("doc_id", byte_bpe.decode_column(spark, docs.token_ids, ranks).alias("decoded")).collect():
        assert row.decoded.decode() == texts[row.doc_id].text


@pytest.mark.parametrize("texts", [[], [(1, ("plain words without any known language", None)), (2, ("77", None)), (3, (None, None))]])
def test_tables_without_rows_or_labels(spark, tmp_path, texts):
    folder = _tables(spark, tmp_path, texts, [])
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert [row.doc_id for row in corpus_pipeline.run(spark, folder).collect()] == [i for i, _ in texts[:1]]
    assert {row.lang_pred for row in corpus_jobs.document_languages(spark, folder).collect()} == ({"und"} if texts else set())
    assert {row.tail_probability for row in corpus_jobs.quality_grades(spark, folder).collect()} == ({0.5} if texts else set())
