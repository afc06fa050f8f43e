"""Small test corpora. All texts, insults and credentials here are synthetic."""

import random
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq

from ledger_spark.llm.tokenizer import resolve_vocabulary_path

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi tu ra ne so pi va du".split(),
    "bb": "sch ung ei pf ten ach ö st ber zu".split(),
    "cc": "ré oi eau ment ç ier ou lè an vi".split(),
}
INSULTS = ["blockhead", "nitwit", "dunderhead"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "x",
    "One two",
    "12 + 34 = 46",
    "a a a a",
    "İstanbul ΣΊΣΥΦΟΣ é ́ ẞ 中文 🙂 no break   wide  \x00 \x1c nul",
    "line\nline\n \n \nline\r\nline\n",
    "it's <|endoftext|> I'LL <|startoftext|>x ~\n~ 1234",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def prose(seed, n_words, lang="aa"):
    rng = random.Random(seed)
    words = (rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(n_words))
    return " ".join(map("".join, words))


def insulting(seed, n_words, lang="aa"):
    rng = random.Random(seed)
    words = prose(seed, n_words, lang).split()
    for insult in rng.choices(INSULTS, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def table(schema, rows):
    """Build an Arrow table, padding rows shorter than the schema with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_documents_df(spark, rows):
    return spark.createDataFrame(table(DOCUMENTS_SCHEMA, rows))


def labels(spark, rows):
    return spark.createDataFrame(table(LABELS_SCHEMA, rows))


def write_corpus(data_dir, rows, label_rows=()):
    pq.write_table(table(DOCUMENTS_SCHEMA, rows), data_dir / "documents.parquet")
    pq.write_table(table(LABELS_SCHEMA, label_rows), data_dir / "labels.parquet")
    return str(data_dir)


def read_column_by_id(data_dir, table_name, column):
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(rows[0].to_pylist(), rows[column].to_pylist()))


def word_vocabulary():
    return resolve_vocabulary_path("word_bpe_49k.json")
