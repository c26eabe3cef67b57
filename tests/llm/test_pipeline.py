"""End-to-end tests of the corpus pipeline on handcrafted cases. All PII is synthetic."""

import pytest

import corpus_pipeline
from ledgersync.session import as_table
from tests.llm.corpora import junk, make_empty_labels, prose, with_conflicting_columns
from tests.support import to_multiset, index_by_key, make_df

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    texts = dict(enumerate(map(prose, range(60)))) | {
        60 + i: junk(i) for i in range(18)
    }
    texts |= {
        80: None,
        81: "",
        82: "too short",
        83: prose(83, 3000),
        84: prose(83, 3000) + " more",
    }
    texts |= {85: texts[0], 86: prose(86) + "Mail jo@example.org now."}
    rows = [
        (
            i,
            text,
            None if i == 7 else "en",
            ("web", None)[i % 10 == 6],
            text and len(text) or None,
        )
        for i, text in texts.items()
    ]
    path = tmp_path_factory.mktemp("corpus")
    docs_df = with_conflicting_columns(
        make_df(DOCS_SCHEMA, rows + rows[:2]), "kept", "spans", "fingerprint", "rate"
    )
    docs_df.write.parquet(f"{path}/documents.parquet")
    labels_df = make_df(
        "doc_id long, quality int", [(i, int(i < 60)) for i in range(30, 72)]
    )
    labels_df.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_transforms_its_input_and_full_run_matches(spark, folder):
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(as_table(stage(spark, stage_dfs[-1], folder)))
    docs_df, filtered_df, deduplicated_df, masked_df, resampled_df, tokenized_df = (
        stage_dfs
    )
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])

    assert {row.doc_id for row in filtered_df.collect()} == {*range(60), 83, 84, 85, 86}
    before = index_by_key(deduplicated_df, "doc_id")
    after = index_by_key(masked_df, "doc_id")
    assert set(before) == {*range(60), 83, 86}
    assert [i for i in before if before[i] != after[i]] == [86]
    assert after[86].text.endswith("Mail [EMAIL] now.") and after[86].n_chars == len(
        after[86].text
    )
    assert set(to_multiset(resampled_df)) <= set(to_multiset(masked_df))
    assert (
        to_multiset(resampled_df, "source")[(None,)]
        > 2 * to_multiset(masked_df, "source")[(None,)]
    )
    assert (
        to_multiset(resampled_df, "source")[("web",)]
        < to_multiset(masked_df, "source")[("web",)]
    )
    assert to_multiset(tokenized_df, "doc_id") == to_multiset(resampled_df, "doc_id")
    assert all(
        len(row.token_ids) == row.n_tokens > 100 for row in tokenized_df.collect()
    )
    assert to_multiset(corpus_pipeline.run(spark, folder)) == to_multiset(tokenized_df)


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    make_df(DOCS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_empty_labels().write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
