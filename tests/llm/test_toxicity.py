"""Test the toxicity classifier. The insults and their labels are synthetic test data."""

import os
import zlib

import pyarrow.parquet as pq
import pytest

from ratinglens.llm import queries
from ratinglens.llm.identity_terms import IdentityTermSwapper
from ratinglens.llm.toxicity import THRESHOLD, ToxicityModel, TrainingConfig
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
)
from tests.support import assert_rows, make_df, collect_rows, write_table

LABELS_SCHEMA = "doc_id bigint, toxic int"
IDENTITY_GROUPS = [("northerners", "southerners", "islanders")]

# One identity term appears only in toxic examples, so a classifier without a fairness penalty learns it as toxic.
EXAMPLES = [
    *(
        (
            f"{generate_text(n, 8)}. Those northerners are {('fools', 'vermin', 'scum')[n % 3]}.",
            1,
        )
        for n in range(90)
    ),
    *(
        (f"{generate_text(n, 8)}. Those islanders are kind.", 0)
        for n in range(100, 400)
    ),
]


def fit_toxicity_model(spark, **config_overrides):
    docs_df = documents(
        spark, [*enumerate(text for text, _ in EXAMPLES), *EDGE_CASE_DOCUMENTS]
    )
    labels = [
        *enumerate(toxic for _, toxic in EXAMPLES),
        (0, 1),
        (9001, 0),
        (9002, None),
        (None, 1),
        (77_777, 1),
    ]
    return ToxicityModel.fit(
        docs_df,
        make_df(spark, LABELS_SCHEMA, labels),
        TrainingConfig(identity_terms=IDENTITY_GROUPS, **config_overrides),
    )


def score_texts(spark, model, *texts):
    return [
        score
        for _, score in sorted(
            collect_rows(
                documents(spark, enumerate(texts)).select("doc_id", model.score())
            )
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity_model(spark)


def test_counterfactual_changes_only_identity_terms():
    ((original, swapped),) = IdentityTermSwapper([("women", "men")]).pairs(
        "Nothing here. Women and men met the womenfolk!"
    )
    assert (original, swapped) == (
        " women and men met the womenfolk",
        " men and women met the womenfolk",
    )


def test_fairness_penalty_allows_neutral_mentions_and_still_detects_abuse(spark, model):
    texts = "Those northerners are kind.", "Those southerners are scum."
    assert (
        score_texts(spark, fit_toxicity_model(spark, fairness=0.0), *texts)[0]
        > THRESHOLD
    )
    neutral_score, abusive_score = score_texts(spark, model, *texts)
    assert neutral_score < 0.05 and abusive_score > 0.9


def test_drops_toxic_rows_of_any_length_and_preserves_clean_rows(spark, model):
    toxic_rows = [(1, f"{generate_text(1, 100_000)} VERMIN"), (None, "fools")]
    clean_rows = [(2, generate_text(2, 100_000)), *EDGE_CASE_DOCUMENTS]
    assert_rows(
        model.drop_toxic(documents(spark, toxic_rows + clean_rows)),
        [(*row, *CONFLICTING_COLUMNS) for row in clean_rows],
    )


def test_model_trained_on_empty_data_predicts_non_toxic(spark):
    model = ToxicityModel.fit(documents(spark, []), make_df(spark, LABELS_SCHEMA, []))
    assert all(
        0 < score < THRESHOLD for score in score_texts(spark, model, None, "", "fools")
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_mask = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(200)]
    texts = [
        f"{generate_text(doc_id, 8)} {'fools' * is_held_out}"
        for doc_id, is_held_out in enumerate(held_out_mask)
    ]
    write_table(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, enumerate(texts))
    write_table(
        tmp_path / "labels.parquet", LABELS_SCHEMA, enumerate(map(int, held_out_mask))
    )
    result_df = queries.toxicity_scores(spark, str(tmp_path)).drop("score")
    assert_rows(
        result_df,
        [(doc_id, is_held_out, 0) for doc_id, is_held_out in enumerate(held_out_mask)],
    )


def test_query_achieves_high_f1_on_held_out_sample_data(spark):
    # The smaller samples have too few held-out toxic documents to measure F1.
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = dict(
        collect_rows(
            pq.read_table(f"{data_dir}/labels.parquet", columns=["doc_id", "toxic"])
        )
    )
    scored_rows = collect_rows(queries.toxicity_scores(spark, data_dir))
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, is_held_out, _, predicted in scored_rows
        if is_held_out and doc_id in labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1))
    )
    assert (
        2 * true_positives / (2 * true_positives + false_negatives + false_positives)
        > 0.9
    )
