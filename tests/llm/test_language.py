import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import SYLLABLES, documents, prose, with_conflicting_columns
from tests.support import to_sorted_tuples
from tramita.llm.language import LanguageProfiles, fit_profiles, identify_language


def build_reference_profile(texts, size):
    words = [
        f" {word} " for text in texts for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    counts = Counter(
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    return sorted(counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], ngram))[
        :size
    ]


def make_corpus(seed, size):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [6, 3, 1], k=size)
    return [
        prose(rng, rng.randint(2, 60), language) for language in languages
    ], languages


def test_profiles_and_distances_match_brute_force(spark):
    texts, languages = make_corpus(0, 60)
    profiles = fit_profiles(documents(spark, texts, lang=languages), profile_size=80)
    texts_by_lang = {
        name: [t for t, lang in zip(texts, languages) if lang == name]
        for name in SYLLABLES
    }
    assert profiles.grams == {
        name: build_reference_profile(texts_by_lang[name], 80) for name in SYLLABLES
    }

    held_out_texts, _ = make_corpus(1, 40)
    for doc_id, language, score in to_sorted_tuples(
        identify_language(documents(spark, held_out_texts), profiles, 50)
    ):
        ngrams = build_reference_profile([held_out_texts[doc_id]], 50)
        distance, nearest = min(
            (
                sum(
                    abs(profile.index(g) - rank) if g in profile else 80
                    for rank, g in enumerate(ngrams)
                ),
                name,
            )
            for name, profile in profiles.grams.items()
        )
        assert (language, score) == (
            nearest,
            pytest.approx(1 - distance / 80 / len(ngrams)),
        )


def test_profiles_fitted_on_samples_classify_held_out_texts(spark):
    texts, languages = make_corpus(2, 400)
    profiles = fit_profiles(
        documents(spark, texts, lang=languages), texts_per_language=15
    )
    held_out_texts, expected_languages = make_corpus(3, 4000)
    predictions = to_sorted_tuples(
        identify_language(documents(spark, held_out_texts), profiles)
    )
    assert [language for _, language, _ in predictions] == expected_languages


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = ["kato", "schein", "kato", "12", None]
    languages = ["aa", "bb", None, "cc", "dd"]
    profiles = fit_profiles(
        with_conflicting_columns(documents(spark, texts, lang=languages))
    )
    assert set(profiles.grams) == {"aa", "bb"}
    long_mixed_text = "kato " * 50_000 + "schein " * 200_000
    texts = [None, "", "12 !́ 😀", "KATO", "KATO", long_mixed_text, "中"]
    ids = [0, 1, 2, 3, 3, None, 5]
    predictions = to_sorted_tuples(
        identify_language(
            with_conflicting_columns(documents(spark, texts, ids)), profiles
        )
    )
    assert [row[1] for row in predictions] == [
        "bb",
        "und",
        "und",
        "und",
        "aa",
        "aa",
        "aa",
    ]
    assert [row[2] for row in predictions[1:]] == [0, 0, 0, 1, 1, 0]


def test_breaks_distance_ties_by_language_name(spark):
    profiles = LanguageProfiles({"zz": ["a"], "yy": ["a"]}, 10)
    assert (
        identify_language(documents(spark, ["a"]), profiles).first().lang_pred == "yy"
    )


def test_handles_empty_input(spark):
    profiles = fit_profiles(documents(spark, [], lang=[]))
    assert to_sorted_tuples(
        identify_language(documents(spark, ["text"]), profiles)
    ) == [(0, "und", 0.0)]
    assert identify_language(documents(spark, []), profiles).count() == 0
