"""Decontamination tests. The benchmark questions defined here are synthetic."""

import random
import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from rotorwatch.llm import decontamination
from rotorwatch.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    tokenize_with_types,
)
from rotorwatch.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    prose,
    read_stored_rows,
    sorted_rows,
    with_conflicting_columns,
)

WALK_TEMPLATE = "{0} walks {2} {4} to meet {1}, who then walks {3} {4} with {0}. How far has {0} gone after the first {2} {4}?"
QUESTION = WALK_TEMPLATE.format("Tom", "Ann", 3, 4, "miles")
LONG_ITEM = prose(40, "item")
ARITHMETIC_QUESTION = (
    "Compute 12 + 345 - 67 + 8 - 90 + 11 - 23 + 45 - 6 + 78 - 9 + 10 - 2"
)
PAINTER_QUESTION = "Who painted Guernica?"
CHINESE_TEMPLATE = "小明有{}个苹果，他给了小红{}个苹果，请问小明现在还剩下多少个苹果？"
SHIRT_TEMPLATE = "A shirt costs {} and is reduced by {}. What is the new price?"
APPLES_TEMPLATE = (
    "{0} buys {2} apples and gives {3} to {1}. How many apples does {0} have left?"
)
AMOUNTS = "12 km + 7 km + 9 km = 3 h + 4 h"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, LONG_ITEM),
    (3, "Which river flows through both capitals?"),
    (4, ARITHMETIC_QUESTION),
    (5, "Is it so?"),
]
BENCHMARK_ITEMS += [
    (6, PAINTER_QUESTION),
    (7, CHINESE_TEMPLATE.format(5, 3)),
    (8, SHIRT_TEMPLATE.format("20 dollars", "15 percent")),
]
BENCHMARK_ITEMS += [
    (9, APPLES_TEMPLATE.format("Tom", "Ann", 5, 2)),
    (10, AMOUNTS),
    (11, "Mitochondria"),
]


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


# Case name -> (passage, expected item IDs, whether the slot values were changed).
PASSAGES = {
    "verbatim": (QUESTION, [1], False),
    "new numbers, names and units": (
        WALK_TEMPLATE.format("Émile", "Priya", "2.5", "twelve", "km"),
        [1],
        True,
    ),
    "two numbers made equal": (
        WALK_TEMPLATE.format("Tom", "Ann", 7, 7, "miles"),
        [1],
        True,
    ),
    "lower case without punctuation": (
        re.sub(r"[,.?]", "\n", QUESTION.lower()),
        [1],
        False,
    ),
    "upper case": (QUESTION.upper(), [1], False),
    "one name replaced by several": (
        WALK_TEMPLATE.format("{}", "Eve", 5, 6, "km").format("Bob", "Carl", "Dan"),
        [],
        False,
    ),
    "two names made one": (WALK_TEMPLATE.format("Bob", "Bob", 5, 6, "km"), [], False),
    "one number replaced by two": (
        WALK_TEMPLATE.format("Bob", "Eve", "{}", 6, "km").format(5, 9),
        [],
        False,
    ),
    "names for numbers": (
        WALK_TEMPLATE.format("Tom", "Ann", "Many", "More", "miles"),
        [],
        False,
    ),
    "thirteen words": (" ".join(LONG_ITEM.split()[5:18]), [2], False),
    "twelve words": (" ".join(LONG_ITEM.split()[5:17]), [], False),
    "a word put in every ten": (
        re.sub(r"((?:\w+ ){10})", r"\1indeed ", LONG_ITEM),
        [2],
        False,
    ),
    "two items": (f"{BENCHMARK_ITEMS[2][1]} {LONG_ITEM}", [2, 3], False),
    "part of a short item": ("Which river flows through both", [], False),
    "a sum verbatim": (ARITHMETIC_QUESTION, [4], False),
    "any other row of numbers": (
        "Totals " + " ".join(map(str, range(100, 130))),
        [],
        False,
    ),
    "a stock phrase": (BENCHMARK_ITEMS[4][1], [], False),
    "a very short question": (PAINTER_QUESTION, [6], False),
    "a very short question about something else": ("Who painted Olympia?", [], False),
    "Chinese": (CHINESE_TEMPLATE.format(5, 3), [7], False),
    "Chinese with new numbers": (
        "题目" + CHINESE_TEMPLATE.format(12, 7) + "答案",
        [7],
        True,
    ),
    "title case": (BENCHMARK_ITEMS[2][1].title(), [3], False),
    "one word capitalised": (
        BENCHMARK_ITEMS[2][1].replace("capitals", "Capitals"),
        [3],
        False,
    ),
    "title case with new numbers": (
        SHIRT_TEMPLATE.format("45 euros", "5 percent").title(),
        [8],
        True,
    ),
    "signs for unit words": (SHIRT_TEMPLATE.format("$30", "10%"), [8], True),
    "a name of two words": (
        APPLES_TEMPLATE.format("Mary Jane", "Ann", 5, 2),
        [9],
        True,
    ),
    "numbers of two words": (
        APPLES_TEMPLATE.format("Tom", "Ann", "forty-five", "twenty-two"),
        [9],
        True,
    ),
    "a fraction": (APPLES_TEMPLATE.format("Tom", "Ann", 5, "1/2"), [9], True),
    "a capital just before a copy": (f"Question {QUESTION}", [1], False),
    "two variants": (
        f"{WALK_TEMPLATE.format('Bob', 'Eve', 5, 6, 'km')} {WALK_TEMPLATE.format('Eve', 'Raj', 1, 2, 'm')}",
        [1],
        True,
    ),
    "a variant with a word put in": (
        WALK_TEMPLATE.format("Bob", "Eve", 5, 6, "km").replace("with", "along with"),
        [1],
        True,
    ),
    "an inconsistent variant with a word put in": (
        "Bob walks 5 km to meet Eve, who then walks 6 km with Bob. Say, How far has Dan gone after the first 9 km?",
        [],
        False,
    ),
    "nothing but amounts": (AMOUNTS, [10], False),
    "other amounts": ("1 m 2 m 3 m 4 kg 5 kg", [], False),
    "a single word": ("MITOCHONDRIA", [], False),
}


@pytest.mark.parametrize("large", [False, True])
def test_flags_only_copies_and_consistent_variants(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rows = [
        (n, f"{prose(n, n)} {PASSAGES[name][0]} {prose(n % 2 * 9, -n)}", name)
        for n, name in enumerate(PASSAGES)
    ]
    results = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, BENCHMARK_ITEMS)
    ).collect()
    expected = {name: case[1:] for name, case in PASSAGES.items()}
    assert {
        row.source: (row.item_ids, row.reparameterised) for row in results
    } == expected
    assert all(
        row.contaminated == bool(row.item_ids) == (row.matched_tokens > 0)
        for row in results
    )
    assert {row.source: row.weak_item_ids for row in results if row.weak_item_ids} == {
        "a stock phrase": [5],
        "a very short question about something else": [6],
        "other amounts": [10],
        "a single word": [11],
    }


def test_case_folded_tokens_match_tokens_of_lowercased_text(spark):
    rng = random.Random(5)
    words = "mary jean émile what the twenty five hundred miles km day 7 2.5 1/2 $ % apples 苹果".split()

    def random_fragment() -> str:
        return rng.choice([str.lower, str.title, str.title, str.upper])(
            rng.choice(words)
        ) + rng.choice("   -,\n")

    docs_df = make_documents_df(
        spark,
        [(n, "".join(random_fragment() for _ in range(n % 40))) for n in range(400)],
    )
    token_rows = docs_df.select(
        tokenize_with_types(F.col("text")), tokenize_with_types(F.lower("text"))
    ).collect()
    assert all(
        mixed_case[True] == lowercase[False] == lowercase[True]
        for mixed_case, lowercase in token_rows
    )
    assert (
        sum(
            len(mixed_case[False]) < len(mixed_case[True])
            for mixed_case, _ in token_rows
        )
        > 100
    )


def test_detects_copy_at_every_offset(spark):
    passage = " ".join(LONG_ITEM.split()[:13])
    docs_df = make_documents_df(
        spark, [(n, f"{prose(n, n)} {passage}") for n in range(300)]
    )
    result_df = find_contamination(docs_df, make_benchmark_df(spark, [(1, LONG_ITEM)]))
    assert [row.matched_tokens for row in result_df.collect()] == [13] * 300


def reference_matches_template(template: str, text: str) -> bool:
    """Return whether the text contains the template with a consistent value per slot and two distinct names."""
    seen = set()
    slot_patterns = (
        [r"[A-ZÉ]\w+(?:[ -][A-Z]\w+)?"] * 2
        + [r"[\d.,/]+|[a-z]+(?:[ -][a-z]+)?"] * 2
        + ["[a-z]+"]
    )

    def slot_to_regex(slot: re.Match) -> str:
        index, is_new = int(slot[1]), slot[1] not in seen
        seen.add(slot[1])
        return f"(?P<s{index}>{slot_patterns[index]})" if is_new else f"(?P=s{index})"

    match = re.search(
        ": " + re.sub(r"\\\{(\d)\\\}", slot_to_regex, re.escape(template)), text
    )
    return bool(match) and match["s0"] != match["s1"]


def test_flags_for_generated_variants_match_reference(spark):
    templates = [
        WALK_TEMPLATE,
        APPLES_TEMPLATE,
        "If {0} lends {1} {2} {4} and gets back {3} {4}, what does {1} still owe {0}?",
        "A tank holds {2} {4}. {0} drains {3} {4} while {1} watches. What share of the {2} {4} did {0} drain?",
        "{0} is {2} and {1} is {3}. When was {0} twice as old?",
    ]
    names = ["Raj", "Émile", "Mary Jane", "Jean-Luc", "Priya", "Li Wei"]
    numbers = ["17", "2.5", "1,200", "3/4", "nine", "forty-five", "two hundred"]
    rng = random.Random(3)
    slot_values = [names, names, numbers, numbers, ["km", "litres", "euros"]]

    def make_variant(template: str) -> str:
        if rng.random() < 0.6:
            return template.format(*map(rng.choice, slot_values))
        return re.sub(
            r"\{(\d)\}", lambda slot: rng.choice(slot_values[int(slot[1])]), template
        )

    rows = [
        (n, f"{prose(n % 7, n)}: {make_variant(templates[n % 5])} {prose(n % 3, -n)}")
        for n in range(400)
    ]
    items = [
        (n, template.format("Tom", "Ann", 3, 4, "miles"))
        for n, template in enumerate(templates)
    ]
    expected = [
        (
            n,
            [
                item_id
                for item_id, template in enumerate(templates)
                if reference_matches_template(template, text)
            ],
        )
        for n, text in rows
    ]
    result_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert sorted_rows(result_df.select("doc_id", "item_ids")) == sorted_rows(expected)
    assert 150 < sum(bool(item_ids) for _, item_ids in expected) < 300


@pytest.mark.parametrize("large", [False, True])
def test_detects_reparameterised_short_questions_with_many_slots(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    items = [
        "If Tom drives 60 km in 2 hours, what is his speed?",
        "What is 15% of 240 dollars?",
        "Tom walks 3 miles each day. How many miles does Tom walk in 5 days?",
        "How many pounds does Ann lift in 5 days?",
        "Tom owes Ann 5 dollars, 7 euros and 9 yen.",
        "Give the mean of 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12.",
        ARITHMETIC_QUESTION,
    ]
    expected = {
        "If Tom drives 90 km in 2 hours, what is his speed?": [0],
        "If Raj drives 45 miles in 3 days, what is his speed?": [0],
        "so Tom drives 90 km in 2 hours, what is his speed?": [],
        "What is 20% of 85 euros?": [1],
        "what is 20% of 85 euros?": [1],
        "Revenue is 20% of 85 euros.": [],
        "Tom walks 3 km each day. How many km does Tom walk in 5 days?": [2],
        "Tom walks 3 km each day. How many miles does Tom walk in 5 days?": [2],
        "Tom walks 3 km each day. How many litres does Tom walk in 5 days?": [],
        "How many kg does Eve lift in 2 weeks?": [3],
        "Bob owes Eve 1 euro, 2 cents and 3 pounds.": [4],
        "Bob owes Bob 1 euro, 2 cents and 3 pounds.": [],
        "Bob owes Eve 1 euro, 2 cents and a favour.": [],
        "Give the mean of 21, 22, 23, 24, 25, 26, 27, 28, 29, 30, 31, 32.": [5],
        "Give the mean of 21, 22, 23, 24, 25, 26 or 28, 29, 30, 31, 32.": [],
        "Compute " + " + ".join(map(str, range(100, 113))): [6],
    }
    cases = [
        (text, passage)
        for passage in expected
        for text in (passage, f"{prose(9, 1)} {passage} {prose(9, 2)}")
    ]
    docs_df = make_documents_df(spark, [(n, *case) for n, case in enumerate(cases)])
    results = find_contamination(
        docs_df, make_benchmark_df(spark, list(enumerate(items)))
    ).collect()
    assert {row.text: row.item_ids for row in results} == {
        text: expected[passage] for text, passage in cases
    }
    assert all(row.reparameterised == row.contaminated for row in results)


def test_corpus_flags_match_13_gram_overlap_with_benchmark(spark, corpus_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in read_stored_rows(corpus_dir, "benchmark", "text")
        )
    )
    docs = read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in docs
    ]
    assert sorted_rows(
        benchmark_leaks(spark, str(corpus_dir)).select("doc_id", "contaminated")
    ) == sorted_rows(expected)
    assert any(contaminated for _, contaminated in expected)


def test_boilerplate_counts_towards_match_without_join_explosion(spark, monkeypatch):
    boilerplate = "choose the one best answer to the question that follows below"
    items = [(n, f"{boilerplate} {prose(10, n)}") for n in range(200)]
    rows = [(n, f"{boilerplate} {prose(5, -n)} {boilerplate}") for n in range(1, 300)]
    rows += [
        (300, f"{boilerplate} {prose(2, 7)}"),
        (301, f"{boilerplate} {prose(1, 8)}"),
        (302, f"{prose(8, 9)} then {boilerplate}"),
    ]
    monkeypatch.setattr(
        decontamination, "_findings", Mock(wraps=decontamination._findings)
    )
    contaminated_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    ).filter("contaminated")
    assert sorted_rows(
        contaminated_df.select("doc_id", "item_ids", "matched_tokens")
    ) == [(300, [7], 13), (302, [9], 19)]
    assert decontamination._findings.call_args.args[0].count() < 20


def test_phrase_repeated_in_item_is_not_double_counted(spark):
    phrase = prose(9, "phrase")
    repetitive_text = "la " * 20
    items = [(1, f"{phrase} {prose(6, 1)} {phrase}"), (2, repetitive_text)]
    rows = [
        (1, f"{prose(5, 2)} {phrase}"),
        (2, items[0][1]),
        (3, "la " * 8),
        (4, repetitive_text),
    ]
    clean_df = drop_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert sorted_rows(clean_df.select("doc_id")) == [(1,), (3,)]


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    clean_rows = make_edge_case_rows()
    contaminated_rows = [
        (5, QUESTION, "a"),
        (None, LONG_ITEM, "a"),
        (8, f"{clean_rows[-1][1]} {QUESTION}", None),
    ] * 2
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, QUESTION),
            (1, QUESTION),
            (None, LONG_ITEM),
            (2, None),
            (3, ""),
            (4, "?!"),
        ],
    )
    clean_df = drop_contaminated(
        make_documents_df(spark, clean_rows + contaminated_rows),
        with_conflicting_columns(benchmark_df, "doc_id", "item"),
    )
    assert sorted_rows(clean_df.select("doc_id", "text", "source")) == sorted_rows(
        clean_rows
    )


def test_handles_conflicting_columns_and_empty_tables(spark, as_if_large):
    docs_df = make_documents_df(spark, [(1, QUESTION)])
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS)
    result_df = find_contamination(
        with_conflicting_columns(docs_df, "Contaminated", "item_id", "template"),
        benchmark_df,
    )
    assert_conflicting_columns_preserved(result_df)
    assert result_df.first().contaminated is True
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 1
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []
