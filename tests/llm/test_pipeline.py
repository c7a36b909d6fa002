"""Test the pipeline stages from raw documents to packed sequences. The credential used here is fake."""

import re
from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from fleetmeter.llm.staging import materialize
from tests.builders import create_df, values
from tests.llm.corpus import replace_random_words, random_text, with_clashing_columns

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ALPHABETS = {"aa": "aeklm", "bb": "ioprs"}


def write_benchmark(spark, directory, rows) -> None:
    pq.write_table(
        create_df(spark, "item_id bigint, text string", rows).toArrow(),
        directory / "benchmark.parquet",
    )


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    benchmark_text = random_text(999, 30, ALPHABETS["aa"])
    rows = [
        (n, random_text(n, 300, ALPHABETS[lang]), lang, f"s{n % 5}", None)
        for n, lang in enumerate(["aa", "bb"] * 15)
    ]
    injected_texts = {
        100: None,
        101: "",
        102: "12345 !!!",
        103: rows[0][1],
        104: replace_random_words(rows[1][1], 0.005, 1),
        105: f"{random_text(105, 100, ALPHABETS['aa'])} {replace_random_words(benchmark_text, 0.1, 1)}",
        106: f'{random_text(106, 100, ALPHABETS["bb"])} password = "made up 1"',
        107: random_text(107, 20_000, ALPHABETS["bb"]),
    }
    rows += [
        rows[2],
        *((n, text, None, None, None) for n, text in injected_texts.items()),
    ]
    write_benchmark(spark, tmp_path, [(1, benchmark_text)])

    docs = input_df = with_clashing_columns(create_df(spark, SCHEMA, rows))
    ids = {row[0] for row in rows}
    removed_ids = {}
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, str(tmp_path)), name)
        remaining_ids = {doc_id for (doc_id,) in values(docs, "doc_id")}
        removed_ids[name], ids = ids - remaining_ids, remaining_ids

    assert list(removed_ids.values()) == [
        {100, 101, 102},
        {103, 104},
        {105},
        set(),
        set(),
    ]
    assert all(
        result.dtypes == input_df.dtypes for result in list(results.values())[:-1]
    )
    assert results["near_dedup"].filter("doc_id = 2").count() == 1
    redacted = results["secret_scan"].filter("doc_id = 106").first()
    assert redacted.text.endswith('password = "<SECRET>"') and redacted.n_chars == len(
        redacted.text
    )


def test_corpus_without_language_labels_keeps_texts_and_logs_message(spark, caplog):
    docs = create_df(
        spark,
        SCHEMA,
        [
            (n, text, None, None, None)
            for n, text in enumerate([random_text(1, 50), None, "12"])
        ],
    )
    assert values(corpus_pipeline.identify_language(spark, docs, ""), "doc_id") == [
        (0,)
    ]
    assert "no document names its language" in caplog.text


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    pq.write_table(
        create_df(spark, SCHEMA, []).toArrow(), tmp_path / "documents.parquet"
    )
    write_benchmark(spark, tmp_path, [])
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "bin_id" in packed_df.columns and packed_df.isEmpty()


def test_readme_example_runs(spark, tiny_data_dir, tmp_path):
    readme = Path(corpus_pipeline.__file__).parent / "fleetmeter" / "llm" / "README.md"
    (example,) = re.findall(r"```python\n(.*?)```", readme.read_text(), re.DOTALL)
    output_dir = str(tmp_path / "sequences")
    exec(
        example.replace("/data/corpus", tiny_data_dir).replace("/data/out", output_dir),
        {"spark": spark},
    )
    assert values(spark.read.parquet(f"{output_dir}/packed"), "max(size(tokens))") == [
        (2048,)
    ]
