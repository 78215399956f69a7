"""A small test corpus in which nearly every row is an edge case. All texts and credentials are synthetic."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
}
# Column names that collide with the operators' own columns.
CLASHING = """key id count shard n_shards spread own_0 data block node component group mix size leaks secrets blob
    repeats score label fingerprint n_tokens host rule longest verdict with.dot""".split()

_SYLLABLES = "ba co di fu ga he ki lo mu ne pa qui ro su ta vé wo xi yu zö".split()
_COMMON = "the of and to in is that".split()


def generate_prose(seed: object, n_words: int) -> str:
    """Generate sentences of synthetic words mixed with stop words."""
    rng = Random(str(seed))
    words = (
        (
            rng.choice(_COMMON)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    )
    return " ".join(word + rng.choice(["."] + [""] * 11) for word in words)


def generate_low_quality_text(seed: int, n_words: int = 80) -> str:
    """Generate prose with one of four kinds of noise, selected by ``seed``."""
    words = generate_prose(seed, n_words).split()
    noisy_variants = (
        [f"{word}###" for word in words],
        [f"{word.upper()}!!" for word in words],
        [f"{word} |" for word in words],
    )
    return " ".join(
        [*noisy_variants, [word for word in words[::8] for _ in range(8)]][seed % 4]
    )


def replace_words(text: str, positions: range | list[int]) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"new{position}" if position in positions else word
        for position, word in enumerate(text.split())
    )


ITEM = generate_prose("item", 40)
SECRET = "0123456789abcdef" * 2
LONG_TEXT = generate_prose("long", 150_000)

_ODD_DOCUMENTS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n", "b"),
    (4, "word", ""),
    (5, "WORD", "é"),
    (6, f"{LONG_TEXT} {ITEM} token = '{SECRET}'", "a"),
    (7, generate_prose("twice", 100), "b"),
    (7, generate_prose("twice", 100), "b"),
    (8, generate_prose("one version", 60), "b"),
    (8, f"{generate_prose('another version', 60)} {ITEM}", "b"),
    (None, generate_prose("no id", 70), "c"),
    (None, None, None),
    (9, generate_prose("no id", 70), "c"),
    (10, replace_words(generate_prose("twice", 100), [50]), "a"),
    (
        11,
        f"😀 {generate_prose('key', 90)} password: hunter2-{SECRET} 終 {generate_prose('after', 90)}",
        "c",
    ),
    (-(2**63), "\x00 <s> ▁ 日本語の文章 \r\n", "a"),
    (2**63 - 1, generate_prose("last", 30), "c"),
]
GOOD_IDS = range(100, 180)
JUNK_IDS = range(200, 240)
DOCUMENTS = [
    (doc_id, text, source, text and len(text) or 0)
    for doc_id, text, source in [
        *_ODD_DOCUMENTS,
        *(
            (doc_id, generate_prose(doc_id, doc_id - 60), "abc"[doc_id % 3])
            for doc_id in GOOD_IDS
        ),
        *(
            (doc_id, generate_low_quality_text(doc_id), "abc"[doc_id % 3])
            for doc_id in JUNK_IDS
        ),
    ]
]
LABELS = [
    *((doc_id, 1) for doc_id in [*GOOD_IDS, 7, 7, 11]),
    *((doc_id, 0) for doc_id in JUNK_IDS),
]
LABELS += [(None, 0), (9, None), (10, 5), (999, 0)]
BENCHMARK = [
    (1, ITEM),
    (2, ITEM.upper()),
    (3, None),
    (4, ""),
    (5, "word"),
    (None, generate_prose("unused", 30)),
    (1, ITEM),
]
PAGES = [
    (1, None, None),
    (2, "", ""),
    (3, "no scheme.example.net/en/", "plain text"),
    (
        4,
        "HTTP://WWW.Example.NET/en/A?x=://#y",
        "<article><h1>Title</h1><p>Text</article>",
    ),
    (
        4,
        "HTTP://WWW.Example.NET/en/A?x=://#y",
        "<article><h1>Title</h1><p>Text</article>",
    ),
    (None, "http://example.net", "<nav>menu</nav>"),
    (5, f"https://{'a.' * 5000}org/fr/{'x' * 20_000}", f"<p>{LONG_TEXT}</p>"),
    (6, "http://ÉCOLE.notexample.net/en/%ff", "<p>école</p>"),
    (7, "https://casino-win.example.org/es/", "<p>win</p>"),
    (8, "ftp://example.com#/de/", "<"),
    (9, "ftp://a.example.com/de/", "<!--"),
]


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet with the ``CLASHING`` columns added; unspecified tables are empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in tables.get(name, [])], schema
        )
        for extra_column in CLASHING:
            table = table.append_column(
                extra_column, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def texts(spark: SparkSession, given: list | dict) -> DataFrame:
    """Create a documents DataFrame from an id-to-text dict, or from a list of texts with ids starting at 0."""
    text_by_id = given if isinstance(given, dict) else dict(enumerate(given))
    return spark.createDataFrame(
        pa.table(
            {
                "doc_id": list(text_by_id),
                "text": pa.array(text_by_id.values(), pa.string()),
            }
        )
    )


def index_by_doc_id(df: DataFrame, column: str) -> dict:
    """Collect a column into a dict keyed by ``doc_id``."""
    return dict(zip(*df.select("doc_id", column).toArrow().to_pydict().values()))
