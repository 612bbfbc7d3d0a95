import math
import zlib
from collections import Counter

import pytest

from tallyard.llm import language
from tallyard.llm.language import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from tallyard.llm.queries import languages
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    check_and_collect_results,
    read_source_table,
)

EXAMPLES = {
    "en": "the other thing",
    "de": "und die größe",
    None: "unlabelled",
    "fr": None,
}


def count_ngrams(text: str) -> Counter:
    padded = f" {text.lower()}  "
    return Counter(
        padded[pos : pos + n] for pos in range(len(text) + 1) for n in (1, 2, 3)
    )


@pytest.fixture(scope="module")
def model(spark):
    training_df = documents(spark, enumerate(EXAMPLES.values()), lang=list(EXAMPLES))
    return train_language_model(training_df, bits=20)


def test_identifies_language_of_held_out_documents(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in read_source_table(sample)}
    predictions = languages(spark, sample).collect()
    assert len(predictions) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.97


def test_scores_match_naive_bayes_posterior(spark, model):
    counts = {lang: count_ngrams(EXAMPLES[lang]) for lang in ("de", "en")}
    vocabulary = set().union(*counts.values())
    likelihoods = {
        lang: math.prod(
            ((lang_counts[ngram] + 0.1) / (lang_counts.total() + 0.1 * len(vocabulary)))
            ** frequency
            for ngram, frequency in count_ngrams("Dint").items()
            if ngram in vocabulary
        )
        for lang, lang_counts in counts.items()
    }
    best_lang = max(likelihoods, key=likelihoods.get)
    actual = check_and_collect_results(
        identify_language(documents(spark, [(1, "Dint")]), model), "lang_pred", "score"
    )
    assert actual == [
        (
            1,
            best_lang,
            pytest.approx(likelihoods[best_lang] / sum(likelihoods.values())),
        )
    ]


def test_handles_edge_cases_and_scores_full_text(spark, model):
    rows = [
        *make_edge_case_documents(),
        (1, "12 !? 🙂"),
        (2, "the thing " * 9_000 + "die größe " * 30_000),
    ]
    docs_df = documents(spark, rows)
    actual = check_and_collect_results(
        identify_language(docs_df, model), "lang_pred", "score"
    )
    assert {row[0] for row in actual if row[1:] == ("und", 0)} == {900, 901, 902, 1}
    assert len(actual) == len(rows) and (2, "de", 1.0) in actual
    assert filter_by_language_score(docs_df, model).count() == len(rows) - 4


def test_language_is_undetermined_without_training_data(spark):
    empty_model = train_language_model(documents(spark, [], lang=[]))
    result_df = identify_language(documents(spark, [(1, "text")]), empty_model)
    assert check_and_collect_results(result_df, "lang_pred", "score") == [(1, "und", 0)]
    assert identify_language(documents(spark, []), empty_model).collect() == []


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_CELLS", 2**16)
    with pytest.raises(ValueError, match="languages"):
        train_language_model(documents(spark, [(1, "a"), (2, "b")], lang=["x", "y"]))
