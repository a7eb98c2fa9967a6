import re
import zlib
from collections import Counter

import numpy as np
import pytest

from martlet.llm import language_id
from martlet.llm.jobs import language_identification
from martlet.llm.language_id import (
    fit_language_profiles,
    identify_language,
    letter_vector,
)
from tests.helpers import index_by_key, tuples
from tests.llm.corpus_helpers import (
    assert_conflicting_columns_preserved,
    documents,
    write_corpus_tables,
    read_source_rows,
    prose,
    with_conflicting_columns,
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "latin": "ka to mi ra su ne".split(),
    "cyrillic": "ка то ми ра су не".split(),
    "han": list("山川日月木水火土"),
}


def sample(language, seed, n_words=30):
    return prose(seed, n_words, SYLLABLES[language])


def reference_profile(texts, dimension):
    counts = Counter()
    for text in texts:
        padded = " " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
        counts.update(zip(padded, padded[1:], padded[2:]))
    profile = np.zeros(dimension)
    for trigram, count in counts.items():
        rotated = [
            np.roll(letter_vector(c, dimension, 0), 2 - n)
            for n, c in enumerate(trigram)
        ]
        profile += count**0.5 * np.prod(rotated, axis=0)
    return profile / np.linalg.norm(profile)


def test_profiles_and_cosine_scores_match_reference(spark):
    texts = {
        lang: [sample(lang, n) for n in range(4)] + ["a", "7 b-c"] for lang in SYLLABLES
    }
    pairs = [(text, lang) for lang, lang_texts in texts.items() for text in lang_texts]
    docs = documents(spark, [(n, *pair) for n, pair in enumerate(pairs)]).coalesce(1)
    profiles = fit_language_profiles(docs, dimension=512)
    expected = np.array([reference_profile(texts[lang], 512) for lang in sorted(texts)])
    assert profiles.languages == tuple(sorted(texts))
    assert profiles.vectors == pytest.approx(expected, abs=1e-5)
    for row in identify_language(docs, profiles).collect():
        cosines = expected @ reference_profile([row.text], 512)
        assert row.lang_pred == profiles.languages[cosines.argmax()]
        assert row.lang_score == pytest.approx(max(cosines.max(), 0), abs=1e-5)


def test_handles_edge_case_rows(spark):
    train_rows = [(1, sample(lang, 1, 300), lang) for lang in SYLLABLES]
    train_rows += [
        (2, "untaught", None),
        (3, None, "silent"),
        (4, sample("latin", 1, 300), "tied"),
    ]
    profiles = fit_language_profiles(
        with_conflicting_columns(documents(spark, train_rows))
    )
    assert profiles.languages == ("cyrillic", "han", "latin", "tied")

    mixed_text = sample("latin", 2, 500) + " " + sample("han", 3, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀 \u0301"),
        (4, mixed_text),
        *[(None, "Katomi")] * 2,
    ]
    result_df = identify_language(
        with_conflicting_columns(documents(spark, rows)), profiles
    )
    assert tuples(result_df.selectExpr("doc_id", "lang_pred", "lang_score > 0")) == [
        *[(None, "latin", True)] * 2,
        *((n, "und", False) for n in (1, 2, 3)),
        (4, "han", True),
    ]
    assert_conflicting_columns_preserved(result_df)


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_profiles(
            documents(spark, [(1, "text", lang) for lang in "abc"]), 64
        )


def test_held_out_accuracy(spark, sample_dir):
    report = index_by_key(language_identification(spark, sample_dir), "doc_id")
    docs = read_source_rows(sample_dir, "documents")
    held_out_docs = [
        doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2
    ]
    assert len(report) == len(docs)
    assert {doc["doc_id"] for doc in held_out_docs} == {
        n for n, row in report.items() if row.held_out
    }
    assert (
        np.mean(
            [report[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out_docs]
        )
        > 0.98
    )


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    held_out_id = next(n for n in range(99) if zlib.crc32(str(n).encode()) % 4 == 2)
    source_dir = write_corpus_tables(
        tmp_path, documents=[(held_out_id, "some text", "en")]
    )
    assert tuples(language_identification(spark, source_dir)) == [
        (held_out_id, True, "und", 0.0)
    ]
