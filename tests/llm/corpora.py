"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": pa.schema([("item_id", pa.int64()), ("text", pa.string())]),
    "embeddings": EMBEDDINGS_SCHEMA,
    "labels": pa.schema(
        [("doc_id", pa.int64()), ("quality", pa.int32()), ("toxic", pa.int32())]
    ),
    "pages": pa.schema([("page_id", pa.int64()), ("url", pa.string())]),
}
COMMON_WORDS = {
    "en": "the of and to a in is that".split(),
    "de": "der die und den von zu das mit".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "\x00 a\x1cb c d\x85e",
    "Ünï İ ſ 文字 😀 é" * 9,
]


def generate_text(seed, words, lang="en"):
    """Generate a mix of random pseudo-words and the language's stop words, with occasional full stops."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(COMMON_WORDS[lang])
        syllables = (
            rng.choice("bdgklmnprst") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )
        return "".join(syllables) + ("." if rng.random() < 0.1 else "")

    return " ".join(generate_word() for _ in range(words))


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def table(schema, rows):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark, rows):
    """Create a DataFrame from rows that supply the leading columns of ``DOCUMENTS_SCHEMA``."""
    return spark.createDataFrame(table(DOCUMENTS_SCHEMA, rows)).repartition(3)


def write_corpus(data_dir, **rows_by_table):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            table(schema, rows_by_table.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir, table_name, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def collect_by_id(df, *columns):
    """Collect the values of ``columns`` into a dict keyed by the DataFrame's first column."""
    arrow_table = df.toArrow()
    values = [arrow_table[column].to_pylist() for column in columns]
    return dict(
        zip(arrow_table[0].to_pylist(), values[0] if len(values) == 1 else zip(*values))
    )


def spans_to_tuples(spans):
    return [tuple(span.values()) for span in spans]
