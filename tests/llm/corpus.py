"""A small synthetic corpus covering document edge cases."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.sources.files import create_literal_df
from meterflow.sources.schemas import BIGINT, STRING, build_struct_type

SCHEMA = build_struct_type(
    doc_id=BIGINT, text=STRING, lang=STRING, source=STRING, n_chars=BIGINT
)

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = """row id size shard slot count key spans bytes start tokens epoch turn lot origin weight group x score
              length offset piece part fingerprint term digest shingles component_id n_words kept a.b""".split()

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly sh wh".split(),
    "fi": "ää ki ssa lla tu ko vi pä ja uu nen ys mi".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ть".split(),
}


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [30, 3, 1])[0] for word in words
    ).strip()


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def _make_edge_case_rows() -> list[dict]:
    rng = random.Random(7)
    labelled_texts = [
        (generate_text(rng, rng.randint(30, 200), lang), lang)
        for lang in [*SYLLABLES] * 12
    ]
    passage = generate_text(rng, 60)
    base_text = generate_text(rng, 120)
    russian_text = generate_text(rng, 40, "ru")
    english_texts = [
        *(
            None,
            None,
            "",
            "",
            " \t\r\n\x0b\x0c",
            "12 + 34 = 46",
            "one",
            "ONE",
            "one two",
            "one\x00two",
        ),
        "no break  here　 \u0085 it's <|endoftext|>  É é 🌧 \n\n end ",
        *(
            base_text,
            base_text,
            base_text.upper(),
            *(mutate_text(rng, base_text, num_edits) for num_edits in (1, 1, 2, 3, 9)),
        ),
        *(
            f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}"
            for _ in range(4)
        ),
        f"{passage}\n{generate_text(rng, 300)}\n{passage}",
        "a" * 3000,
        "buy now | # <b> " * 40,
        generate_text(rng, 25_000),
    ]
    # The shared byte span starts and ends inside a multi-byte UTF-8 character.
    labelled_texts += [
        (f"é{russian_text}я", "ru"),
        (f"ũ{russian_text}ю", "ru"),
        (generate_text(rng, 50), None),
    ]
    labelled_texts += [(text, "en") for text in english_texts]
    doc_ids = rng.sample(
        [-(2**63), -5, 2**63 - 1, *range(len(labelled_texts) - 3)], len(labelled_texts)
    )
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "source": rng.choice(["web"] * 6 + ["books", None]),
        }
        for doc_id, (text, lang) in zip(doc_ids, labelled_texts, strict=True)
    ]


_UNIQUE_ROWS = _make_edge_case_rows()
TEXTS = {row["doc_id"]: row["text"] for row in _UNIQUE_ROWS}
# Add an exact duplicate, a duplicate ID whose text sorts lower, a null ID and an all-null row.
ROWS = [
    *_UNIQUE_ROWS,
    _UNIQUE_ROWS[0],
    _UNIQUE_ROWS[1] | {"text": "!"},
    _UNIQUE_ROWS[2] | {"doc_id": None},
    {},
]


def documents(spark, rows: list[dict]) -> DataFrame:
    """Build a documents DataFrame with extra columns to expose column name collisions."""
    docs_df = create_literal_df(spark, rows, SCHEMA).coalesce(3)
    return docs_df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_documents_from_texts(spark, texts: dict[int, str]) -> DataFrame:
    return documents(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()]
    )
