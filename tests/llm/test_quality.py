import math
import re
from collections import Counter

import pytest

from pricesieve.llm.quality import judge_quality, language_references
from pricesieve.llm.queries import quality_rules
from tests.llm.brute_force import compute_quality_counts
from tests.llm.corpora import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (n, generate_text(n, 400, lang), lang)
        for n, lang in enumerate(["en", "de"] * 10)
    ]
    references_df = language_references(
        documents(
            spark, [*rows, (90, "too little", "fr"), (91, generate_text(1, 2000), None)]
        )
    )
    return spark.createDataFrame(references_df.toArrow())


def test_counts_equal_brute_force(spark):
    unique_words = [f"w{n}" for n in range(40)]
    boundary_text = " ".join([*"abcde", *unique_words, *"abcde"])
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "x\n\n \nx\nx\r\n \n<b>#1 & 5%</b>\nx",
    ]
    texts += [boundary_text, boundary_text.replace("w0 ", "")]
    texts += [
        " ".join(unique_words[:9]),
        " ".join(unique_words[:10]),
        f"{generate_text(1, 60_000)}\n{generate_text(1, 7)}",
        "ho hum " * 30_000,
    ]
    actual = collect_by_id(
        judge_quality(
            documents(spark, [(n, text, "en") for n, text in enumerate(texts)])
        ),
        *COUNT_COLUMNS,
    )
    assert actual == {n: compute_quality_counts(text) for n, text in enumerate(texts)}


def test_language_reference_requires_enough_text_and_contains_most_frequent_words(
    references,
):
    words_by_lang = collect_by_id(references, "common_words")
    assert words_by_lang.keys() == COMMON_WORDS.keys()
    assert all(
        set(words) == set(COMMON_WORDS[lang]) for lang, words in words_by_lang.items()
    )


def test_rejects_junk_and_keeps_prose_regardless_of_language_label(spark, references):
    english = generate_text(50, 300)
    german = generate_text(51, 300, "de")
    # The last four rows are intentionally corrupted.
    rows = [
        (1, english, "en"),
        (2, german, "en"),
        (3, german, None),
        (4, english, "xx"),
        (5, generate_text(52, 12), "en"),
    ]
    rows += [(6, english.upper(), "en"), (7, english.replace(" ", "### "), "en")]
    rows.append((8, " ".join(map(str, range(300))), "en"))
    rows.append((9, " ".join(word for word in english.split() if len(word) > 4), "en"))
    actual = collect_by_id(
        judge_quality(documents(spark, rows), references),
        "kept",
        "base_failed",
        "reference_lang",
    )
    assert [doc_id for doc_id in sorted(actual) if actual[doc_id][0]] == [1, 2, 3, 4, 5]
    assert not any(failed for _, failed, _ in actual.values())
    assert [actual[doc_id][2] for doc_id in (1, 2, 3, 4)] == ["en", "de", "de", "en"]


def test_uses_jensen_shannon_distance_and_exempts_short_texts(spark, references):
    references_df = spark.createDataFrame(
        [("en", 1000, [1.0, 0.0, 0.0, 0.0, 0.0, 0.0], ["z"], [1.0, 0.0])],
        references.schema,
    )
    scored_df = judge_quality(
        documents(spark, [(1, "a b c d e f g h i j ", "en")]), references_df
    )
    actual = collect_by_id(scored_df, "class_distance", "word_distance", "kept")
    expected_class_distance = math.sqrt(
        (0.5 * math.log2(0.5 / 0.75) + 0.5 + math.log2(1 / 0.75)) / 2
    )
    assert actual[1] == (
        pytest.approx(expected_class_distance),
        pytest.approx(1.0),
        True,
    )


def test_distances_equal_brute_force(spark, references):
    def js_distance(counts, reference_probs):
        pairs = [
            (count / sum(counts), prob)
            for count, prob in zip(counts, reference_probs, strict=True)
        ]
        return math.sqrt(
            sum(p * math.log2(2 * p / sum(pair)) for pair in pairs for p in pair if p)
            / 2
        )

    reference = references.where("lang = 'en'").first()
    texts = [f"{generate_text(n, 300)} In 1984 (§)" for n in range(60, 66)]
    scored_df = judge_quality(
        documents(spark, [(n, text, "en") for n, text in enumerate(texts)]), references
    )
    for n, actual in collect_by_id(
        scored_df, "class_distance", "word_distance"
    ).items():
        class_counts = [
            len(re.findall(pattern, texts[n]))
            for pattern in (" ", "[a-z]", "[.()]", "[A-Z]", "[0-9]", "§")
        ]
        word_counts = Counter(
            word if word in reference.common_words else None
            for word in texts[n].split()
        )
        word_distance = js_distance(
            [word_counts[word] for word in [*reference.common_words, None]],
            reference.word_shares,
        )
        assert actual == pytest.approx(
            (js_distance(class_counts, reference.class_shares), word_distance)
        )


def test_rejects_junk_and_keeps_prose_regardless_of_text_volume_per_language(spark):
    def generate_junk(seed, n_words):
        """Generate intentionally corrupted text."""
        return " ".join(f"ab {seed}{n}#{7 * n}$" for n in range(n_words // 2))

    prose_rows = [(generate_text(n, 300), "en") for n in range(40)]
    prose_rows += [
        (generate_text(n, n_words, "de"), f"de{n_words}")
        for n_words in (200, 600)
        for n in range(3)
    ]
    prose_rows += [
        (
            "\n".join(
                f"{''.join(chr(0x4E00 + 9 * n + k) for k in range(20))}。"
                for n in range(60)
            ),
            "zh",
        )
    ]
    junk_rows = [
        (generate_junk(0, 900), "small"),
        (generate_junk(0, 1200), "large"),
        *[(generate_junk(1, 200), "copied")] * 12,
    ]
    junk_rows += [(generate_junk(n, 200), "varied") for n in range(12)]
    scored_df = judge_quality(
        documents(spark, [(n, *row) for n, row in enumerate(prose_rows + junk_rows)])
    )
    assert collect_by_id(scored_df, "kept", "base_failed") == {
        n: (n < len(prose_rows), False) for n in range(len(prose_rows + junk_rows))
    }


def test_falls_back_to_count_rules_without_references(spark):
    actual = collect_by_id(
        judge_quality(documents(spark, [(1, generate_text(1, 50)), (2, "too short")])),
        "kept",
        "class_distance",
    )
    assert actual == {1: (True, None), 2: (False, None)}


def test_small_batch_uses_stored_language_references(spark, references, tmp_path):
    # The second text is intentionally corrupted.
    rows = [
        (1, generate_text(50, 300), "en"),
        (
            2,
            " ".join(word for word in generate_text(51, 300).split() if len(word) > 4),
            "en",
        ),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    references.write.parquet(f"{tmp_path}/language_references.parquet")
    assert collect_by_id(
        quality_rules(spark, str(tmp_path)), "kept", "base_failed"
    ) == {1: (True, False), 2: (False, False)}


def test_filter_plan_avoids_python_udfs_and_shuffles_and_splits_text_once(
    spark, references, sample_dir, capsys
):
    judge_quality(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), references
    ).where("kept").explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "hashpartitioning" not in plan
    assert plan.count("array_remove(split(") == 1
