"""Test every pipeline stage end to end on a corpus with injected defects and edge cases."""

import random
from collections import Counter

import corpus_pipeline
from lotwash.operators.columns import create_local_frame
from tests.llm.corpora import (
    collect_by_id,
    documents,
    mutate_words,
    generate_words,
    with_conflicting_columns,
)


def run_corpus_pipeline(spark, data_dir, docs, benchmark_items):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = create_local_frame(
        spark, list(enumerate(benchmark_items)), "item_id long, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    return [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.PIPELINE_STAGES
    ]


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [" ".join(generate_words(rng, 100)) for _ in range(30)]
    benchmark_item = " ".join(generate_words(rng, 30))
    rows = [
        (i, text, "aa", ["web", None][i % 2]) for i, text in enumerate(clean_texts[:26])
    ]
    rows += [
        (50, None),
        (51, ""),
        (52, "12 34"),
        (53, clean_texts[0]),
        (54, f"{clean_texts[1]}\n{clean_texts[26]}"),
        (
            55,
            "\n".join(
                " ".join(clean_texts[2].split()[i : i + 20]) for i in range(0, 100, 20)
            ),
        ),
        (56, f"{clean_texts[27]} {benchmark_item}"),
        (57, " ".join(generate_words(rng, 50_000))),
        (None, clean_texts[28], None, None),
        rows[3],
    ]
    # Line deduplication leaves only the changed lines of these near-duplicates of document 60.
    base_words = generate_words(rng, 400)
    for doc_id in range(60, 70):
        words = mutate_words(rng, base_words, 4 * (doc_id > 60))
        rows.append(
            (doc_id, "\n".join(" ".join(words[i : i + 5]) for i in range(0, 400, 5)))
        )
    docs = with_conflicting_columns(documents(spark, rows))
    *filtered_dfs, mix_df = run_corpus_pipeline(spark, tmp_path, docs, [benchmark_item])
    remaining_ids = Counter(row[0] for row in rows)
    expected_removals = [[50, 51, 52], [53], [3, 55, *range(61, 70)], [56]]
    for stage_df, removed_ids in zip(filtered_dfs, expected_removals, strict=True):
        remaining_ids -= Counter(removed_ids)
        assert stage_df.dtypes == docs.dtypes
        assert (
            Counter(row.doc_id for row in stage_df.select("doc_id").collect())
            == remaining_ids
        )
    assert collect_by_id(filtered_dfs[-1])[54].text == clean_texts[26]
    copy_counts = Counter(
        row.doc_id for row in mix_df.where("source IS NULL").collect()
    )
    assert copy_counts == dict.fromkeys([None, *range(1, 26, 2)], 3)


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    mix_df = run_corpus_pipeline(spark, tmp_path, documents(spark, []), [])[-1]
    assert mix_df.isEmpty() and mix_df.columns[-1] == "epoch"
