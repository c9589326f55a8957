from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reachmill.llm import letters, queries
from reachmill.llm.corpus import in_fold, read_table
from reachmill.llm.language import (
    LetterEmbeddings,
    drop_unidentified,
    identify_language,
    fit_language_prototypes,
)
from reachmill.operators.rows import create_small_dataframe
from tests.llm.corpora import column, documents, generate_text
from tests.support import sort_rows, rows

# Synthetic languages. The first two use the same letters in a different order.
SYLLABLES = {
    "open": "ta ne ri so lu",
    "shut": "tan ers ilu ost",
    "other": "да не ри со лу",
}


@pytest.fixture(scope="module")
def prototypes(spark):
    examples = [
        (lang, generate_text(0, 500, syllables))
        for lang, syllables in SYLLABLES.items()
    ]
    edge_cases = [
        (None, "no language"),
        ("digits", "123"),
        ("nothing", None),
        ("twin", examples[1][1]),
    ]
    return fit_language_prototypes(
        create_small_dataframe(spark, examples + edge_cases, "lang string, text string")
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text(st.sampled_from("ab Ä1漢") | st.characters(codec="utf-8")), min_size=1
    )
)
def test_trigram_counts_match_reference(texts):
    expected = Counter()
    for text_index, text in enumerate(texts):
        words = "".join(
            char.lower()[0] if char.isalpha() else " " for char in text
        ).split()
        padded = f" {' '.join(words)} "
        expected.update((text_index, padded[i : i + 3]) for i in range(len(padded) - 2))
    trigrams, text_indices, columns, counts = letters.trigram_counts(texts)
    decoded = [
        "".join(map(chr, code_points)) for code_points in letters.unpack(trigrams)
    ]
    assert {
        (n, decoded[c]): count for n, c, count in zip(text_indices, columns, counts)
    } == expected


def test_permuted_trigrams_have_nearly_orthogonal_vectors():
    trigrams, *_ = letters.trigram_counts(["abc cba bca aaa"])
    vectors = LetterEmbeddings(2048, seed=0).bind(trigrams).astype(float)
    assert np.abs(vectors @ vectors.T / 2048 - np.eye(len(vectors))).max() < 0.1


def test_classifies_unseen_texts_and_breaks_ties_by_language_order(spark, prototypes):
    assert prototypes.languages == ["open", "other", "shut", "twin"]
    docs = documents(
        spark, enumerate(generate_text(1, 5, s).upper() for s in SYLLABLES.values())
    )
    predictions = identify_language(docs, prototypes).where("score BETWEEN 0.3 AND 1")
    assert rows(predictions, "doc_id", "lang_pred") == list(enumerate(SYLLABLES))


def test_only_texts_without_letters_are_undetermined(docs, records, prototypes):
    letter_flags = [
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in records
    ]
    predictions = identify_language(docs, prototypes).collect()
    assert sort_rows(
        (row.doc_id, row.lang_pred != "und") for row in predictions
    ) == sort_rows(letter_flags)
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in predictions)

    filtered_df = drop_unidentified(docs, prototypes, min_score=0)
    assert filtered_df.dtypes == docs.dtypes
    assert rows(filtered_df, "doc_id", "score") == sort_rows(
        (doc_id, "score") for doc_id, flag in letter_flags if flag
    )


def test_drops_unknown_language_regardless_of_padding(spark, prototypes):
    def generate_padded_texts(syllables: str) -> list[str]:
        unpadded = (
            generate_text(seed, n_words, syllables)
            for seed in range(5)
            for n_words in (8, 28, 100)
        )
        return [text.ljust(length) for text in unpadded for length in (0, 199, 200)]

    known_texts = [*generate_padded_texts(SYLLABLES["open"]), "tane"]
    docs = documents(
        spark, enumerate(known_texts + generate_padded_texts("κα νε ρι σο λυ"))
    )
    assert rows(drop_unidentified(docs, prototypes), "doc_id", "text") == list(
        enumerate(known_texts)
    )


def test_scores_match_reference_cosine_similarity(spark, prototypes):
    def embed_char(char: str) -> np.ndarray:
        return (
            np.random.default_rng([0, ord(char)]).integers(0, 2, 2_048, np.int8) * 2.0
            - 1
        )

    def build_profile(text: str) -> np.ndarray:
        total, padded = np.zeros(2_048), f" {text} "
        for (a, b, c), count in Counter(zip(padded, padded[1:], padded[2:])).items():
            trigram_vector = (
                np.roll(embed_char(a), 2) * np.roll(embed_char(b), 1) * embed_char(c)
            )
            total += round(8 * count**0.5) * trigram_vector
        return total / np.linalg.norm(total)

    profiles = {
        lang: build_profile(generate_text(0, 500, syllables))
        for lang, syllables in SYLLABLES.items()
    }
    texts = [
        generate_text(seed, 1 + seed, " ".join(SYLLABLES.values()))
        for seed in range(12)
    ]
    for doc_id, lang, score in rows(
        identify_language(documents(spark, enumerate(texts)), prototypes)
    ):
        similarities = {
            name: vector @ build_profile(texts[doc_id])
            for name, vector in profiles.items()
        }
        assert lang == max(
            similarities, key=similarities.get
        ) and score == pytest.approx(similarities[lang])


def test_all_texts_are_undetermined_without_training_data(docs, records):
    empty_prototypes = fit_language_prototypes(docs)
    num_with_letters = sum(any(map(str.isalpha, text or "")) for _, text in records)
    assert drop_unidentified(docs, empty_prototypes).count() == num_with_letters
    predictions = identify_language(docs, empty_prototypes)
    assert rows(predictions, "lang_pred", "score") == [("und", 0.0)] * len(records)


def test_job_is_accurate_and_does_not_leak_held_out_labels(spark, sample, tmp_path):
    predictions = rows(queries.document_languages(spark, sample))
    true_labels = column(sample, "documents", "lang")
    assert (
        np.mean(
            [
                true_labels[doc_id] == lang
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        > 0.98
    )

    masked_lang = F.when(in_fold(2, 4), "xx").otherwise(F.col("lang"))
    docs = (
        read_table(spark, sample, "documents")
        .withColumn("lang", masked_lang)
        .repartition(3)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(queries.document_languages(spark, tmp_path)) == predictions
