"""Small test corpora. All prose is generated from random syllables."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        dict(
            doc_id="int64",
            text="string",
            lang="string",
            source="string",
            n_chars="int64",
        )
    ),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
    "benchmark": pa.schema({"item_id": "int64", "text": "string"}),
    "pages": pa.schema({"page_id": "int64", "url": "string", "html": "string"}),
}
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row salt word bit bits term position count fingerprint component_id text_hash document size "
    "draw weight budget n_copies source_key label rank masked sha1 payload capture a.b"
).split()
EDGE_CASE_TEXTS = [None, "", " \t\n", "x", "!?", "🙂 Ünï\x00code ÉÀ"]
EDGE_CASE_TEXTS += ["one\rtwo\vthree\ffour\x1cfive\xa0six"]


def arrow_table(name, rows):
    """Build an Arrow table from tuples of its leading columns. Remaining columns are null."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows))


def create_documents_df(spark, texts):
    return table(spark, "documents", enumerate(texts))


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def write_corpus(corpus_dir, **tables):
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def generate_prose(seed, n_words, syllables="ta ko mi ru sen lo the ar in es"):
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )
