"""Benchmark decontamination. The questions are made up for the tests."""

from quayline.llm import decontamination
from tests.llm.support import make_documents_df, generate_text, table
from tests.support import assert_same_rows

QUESTION_TEMPLATE = "{0} walks {2} {3} with {1} and then {0} runs 3 {3} more. How far behind {0} is {1} now?"
ITEMS = {
    1: QUESTION_TEMPLATE.format("Alice", "Bob", "12", "miles"),
    2: generate_text("item", 50),
    3: generate_text("item", 50),
    4: "which river feeds the northern lake",
    5: "yes or no",
    6: None,
    7: " ".join(map(str, range(40))),
}


def make_items_df(spark, items=ITEMS):
    return table(spark, list(items.items()), item_id="int64", text="string")


def test_detects_verbatim_and_reparameterised_items(spark):
    passage = ITEMS[2].split()
    edited = ["changed" if n % 11 == 10 else word for n, word in enumerate(passage)]
    inconsistent = "Ann walks 2 km with Eve and then Joe runs 3 cm more. How far behind Max is Ann now?"
    cases = {
        ITEMS[1]: ([1], False),
        ITEMS[1].upper().replace(" ", " |\n"): ([1], False),
        QUESTION_TEMPLATE.format("Zoë", "Kemal", "1,250.5", "km"): ([1], True),
        QUESTION_TEMPLATE.format("Bob", "Alice", "seven", "yards"): ([1], True),
        QUESTION_TEMPLATE.format("Zoë", "Zoë", "4", "km"): ([], False),
        inconsistent: ([], False),
        " ".join(passage[20:33]): ([2, 3], False),
        " ".join(passage[20:32]): ([], False),
        " ".join(edited): ([2, 3], False),
        "Which river feeds the northern lake?": ([4], False),
        "yes or no": ([], False),
        " ".join(map(str, range(100, 160))): ([], False),
    }
    docs = make_documents_df(
        spark,
        (
            (n, f"{generate_text(n)} {text} {generate_text(-n)}")
            for n, text in enumerate(cases)
        ),
    )
    results = (
        decontamination.detect_contamination(docs, make_items_df(spark))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        dict(zip(cases, ((row.item_ids, row.reparameterised) for row in results)))
        == cases
    )
    assert all(
        row.contaminated == bool(row.item_ids) == (row.coverage > 0) for row in results
    )


def test_edge_case_rows_are_checked_independently(spark):
    words = ITEMS[4].split()
    clean = [(1, None), (2, ""), (3, "clean"), (None, "clean"), (None, "clean")]
    clean += [(5, " ".join(words[:3])), (6, " ".join(words[3:]))]
    contaminated = [
        (3, ITEMS[1]),
        (3, ITEMS[1]),
        (None, ITEMS[2]),
        (4, f"{generate_text(0, 90_000)} {ITEMS[2]}"),
    ]
    docs = make_documents_df(spark, clean + contaminated)
    filtered_df = decontamination.drop_contaminated(docs, make_items_df(spark))
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), clean)
    flags_df = decontamination.detect_contamination(docs, make_items_df(spark)).select(
        "doc_id", "contaminated"
    )
    assert_same_rows(
        flags_df, [(row[0], row in contaminated) for row in clean + contaminated]
    )


def test_empty_benchmark_matches_nothing(spark):
    docs = make_documents_df(spark, [(1, ITEMS[1])])
    assert (
        decontamination.drop_contaminated(docs, make_items_df(spark, {})).count() == 1
    )
