"""Generate synthetic training examples for a corpus with no PII labels.

Each example inserts one synthetic entity or hard negative into context words sampled from a
document in the corpus. All names, numbers and addresses are randomly generated.
"""

import itertools
import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from quayline.llm import texts
from quayline.llm.pii.features import ANCHOR, WORD_CLASSES
from quayline.llm.selection import bounded_sample, select_text_columns

NUM_EXAMPLES = 4000

# Template syntax: «» enclose the entity, # is a digit, {Word} and {word} are random words,
# {HEX} is a random hex key, and any other placeholder is a word from that word class.
ENTITY_TEMPLATES = {
    "email": (
        "«{word}@{word}.com»",
        "«{word}.##@{word}#.{word}.org»",
        "«{word}.{word}@{word}.net»",
        "«{word} at {word} dot com»",
        "«{word} [at] {word} [dot] org»",
        "«{word}.{word} (at) {word} (dot) net»",
    ),
    "ip": ("«1##.##.#.1##»", "«##.1##.1##.##»", "«##.##.##.##»", "«#.1##.##.#»"),
    "card": ("«################»", "«#### #### #### ####»", "«####-####-####-####»"),
    "phone": (
        "«+# (###) ###-####»",
        "«+## ## #### ####»",
        "«(###) ###-####»",
        "«###-###-####»",
        "«###.###.####»",
        "{call}: «0# ## ## ## ##»",
        "{call} «0#### ######»",
        "{call}: «###-####»",
    ),
    "person": (
        "{title} «{Word}»",
        "{title}. «{Word}»",
        "{title} «{Word} {Word}»",
        "{title}. «{Word} {Word}»",
        "{greeting} «{Word} {Word}»,",
        "{greeting}: «{Word} {Word}»",
        "{greeting},\n«{Word} {Word}»",
        "{greeting} {title}. «{Word}»,",
        "my name is «{Word} {Word}»",
    ),
    "address": (
        "«### {Word} {street}»",
        "«## {Word} {street}»",
        "«#### {Word} {Word} {street}»",
        "«## {street} {Word}»",
        "«{Word} {street} ##»",
        "«{street} {Word} ##»",
    ),
    "birth_date": (
        "{birth} «##/##/19##»",
        "{birth}: «19##-##-##»",
        "{birth}: «##.##.19##»",
        "{birth} on «## {month} 19##»",
        "{birth} on «{month} #, 19##»",
        "{birth} «# {month} 19##»",
    ),
    "id_number": (
        "«###-##-####»",
        "{document}: «###-##-####»",
        "{document} «#########»",
    ),
    "bank_account": (
        "«DE## #### #### #### #### ##»",
        "«ES## #### #### #### #### ####»",
    ),
    "password": (
        "{secret}=«{HEX}»",
        '{secret} = "«{HEX}»"',
        "{secret}: «{HEX}»",
        "{secret}: «{Word}##»",
        "{secret}=«{word}#»",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    "#",
    "##",
    "####",
    "#.#",
    "version #.",
    "{Word} #.##.#",
    "{Word} {Word}, {word} #",
    "CC BY #.#.",
    "in 19##",
    "19##-20##",
    "(20##)",
    "on ## {month} 20##",
    "{month} #, 20##",
    "20##-##-##",
    "##/##/20##",
    "##.##.20##",
    "##:##",
    "$#,###.##",
    "##%",
    "### {Word} {Word}",
    "{Word} ##",
    "pages ###-###",
    "order #########",
    "ISBN 978-#-###-#####-#",
    "## ## ## ## ##",
    "{word}={HEX}",
    '{word} = "{HEX}"',
    "the name of {Word}",
    "{title} {word}",
    "{greeting} {word}",
    "{secret} {word}",
    "a dot {word}",
    "@{word}",
)

_CONTEXT_WORDS = 3
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_EXAMPLE_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("spans", pa.list_(_SPAN_TYPE))]
)


def generate_examples(docs: DataFrame, count: int = NUM_EXAMPLES) -> DataFrame:
    """Generate `count` examples (`doc_id`, `text`, `spans`) from at most `count` documents.

    Documents are reused if there are too few. If there are none, examples have no context words.
    """
    docs = select_text_columns(docs)
    sampled_ids = bounded_sample(docs.select("doc_id").dropna().distinct(), count)
    doc_id_cycle = itertools.cycle(
        sorted(row.doc_id for row in sampled_ids.collect()) or [0]
    )
    assignments = docs.sparkSession.createDataFrame(
        pa.table(
            {
                "id": np.arange(count),
                "doc_id": np.fromiter(doc_id_cycle, np.int64, count),
            }
        )
    )
    grouped_docs = docs.join(broadcast(assignments), "doc_id", "semi").groupBy("doc_id")

    def generate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = map(
                _build_example, batch["id"].to_pylist(), texts.to_strings(batch["text"])
            )
            yield pa.RecordBatch.from_pylist(list(examples), _EXAMPLE_SCHEMA)

    return assignments.join(
        grouped_docs.agg(F.min("text").alias("text")), "doc_id", "left"
    ).mapInArrow(
        generate_partition,
        "doc_id long, text string, spans array<struct<kind: string, start: long, end: long>>",
    )


def _build_example(number: int, document: str) -> dict:
    rng = random.Random(number)
    words = document.split(" ")
    start = rng.randrange(len(words))
    # Drop context words that may be real PII, since they would be mislabelled as negatives.
    context = [
        w for w in words[start : start + 2 * _CONTEXT_WORDS] if not re.search(ANCHOR, w)
    ]
    insert_at = rng.randint(0, len(context))
    kind = (
        rng.choice([*ENTITY_TEMPLATES, "person", "phone", "password"])
        if rng.random() < 0.6
        else None
    )
    rendered = _fill(
        rng.choice(ENTITY_TEMPLATES[kind] if kind else HARD_NEGATIVE_TEMPLATES), rng
    )
    prefix, entity, suffix = re.split("[«»]", rendered) if kind else (rendered, "", "")
    before = " ".join([*context[:insert_at], prefix])
    after = " ".join([suffix or rng.choice(["", "", ".", ","]), *context[insert_at:]])
    if kind == "person" and after[:2].istitle():
        after = "," + after
    spans = (
        [{"kind": kind, "start": len(before), "end": len(before + entity)}]
        if kind
        else []
    )
    return {"doc_id": number, "text": before + entity + after, "spans": spans}


def _fill(template: str, rng: random.Random) -> str:
    def render_placeholder(match: re.Match) -> str:
        if match[0] == "#":
            return rng.choice(string.digits)
        if match[1] in WORD_CLASSES:
            return rng.choice(WORD_CLASSES[match[1]].split())
        if match[1] == "HEX":
            return rng.randbytes(rng.randint(6, 20)).hex()
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
        return word.title() if match[1] == "Word" else word

    return re.sub(r"#|\{(\w+)\}", render_placeholder, template)
