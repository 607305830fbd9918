"""Small test corpora. All texts and URLs are synthetic."""

import random
import re
import string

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

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "size",
    "key",
    "row",
    "original",
    "lines",
    "cut",
    "count",
    "score",
    "kept",
    "host",
    "path",
    "rule",
    "length",
    "rank",
    "n_copies",
    "join_salt",
    "order_slice",
    "greatest",
    "leaves",
    "best",
    "row_key",
    "cleaned",
    "a.b",
)

_TO_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_case_words(text):
    return split_on_whitespace((text or "").translate(_TO_LOWER_CASE))


def generate_text(seed, n_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(_number_to_word(rng.randrange(vocab_size)) for _ in range(n_words))


def _number_to_word(number):
    return "".join(
        "bdklmnprst"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(number)
    )


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def to_documents_table(rows):
    """Build an Arrow table from (doc_id, text) tuples, optionally followed by language and source."""
    padded_rows = [(*row, *("en", "site")[len(row) - 2 :]) for row in rows]
    return pa.Table.from_pylist(
        [
            dict(zip(DOCUMENTS_SCHEMA.names, (*row, len(row[1] or ""))))
            for row in padded_rows
        ],
        DOCUMENTS_SCHEMA,
    )


def documents(spark, rows):
    return spark.createDataFrame(to_documents_table(rows))


def read_table_rows(folder, name, *columns):
    return list(
        zip(
            *pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def make_edge_case_documents():
    cookie_notice = "We use made-up cookies."
    long_text = generate_text(0, 30_000)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "ONE",
        "one two three",
        "One  two\tthree",
        "one two three four",
        "12345 !!! 678",
        "Éa éa ÉA\u00a0x \u2003y\x1cz\u0085",
        "😀 漢字 漢字\r\n😀 漢字 漢字\r\n",
        "a\x00b \x00 a",
        "x" * 5000,
        "x" * 5001,
        "a b c d e " * 40,
        "a\n\n \na\n \n\na\n",
        "it's  they'll   \n\n  go <|endoftext|> on ",
        "# * $ % & | < > " + generate_text(1, 30),
        long_text,
        apply_random_edits(long_text, 1, 50),
        cookie_notice,
        *[
            f"{generate_text(seed, 40)}\n {cookie_notice}\t\n\n{generate_text(-seed, 25)}"
            for seed in range(2, 30)
        ],
    ]
    sources = [None, "", "Z", "a", "é", "😀", "\uffff", *"bcdefg"]
    ids = [-(2**63), 2**63 - 1, *range(-5, len(texts))]
    return [
        (ids[i], text, [None, "en", "de"][i % 3], sources[i % len(sources)])
        for i, text in enumerate(texts)
    ]


def make_edge_case_pages():
    urls = [
        None,
        "",
        "no scheme.net/",
        "://",
        "http://NET/",
        "http://net",
        "http://planet/",
        "ftp://a.NET?x=/en/",
        "https://Example.NET/en/1",
        "https://www.example.net/EN/",
        "https://badexample.net/en/",
        "x://É.org/fr/#/de/",
        "https://example.com/de",
        "https://m.example.com/de/?u=http://a.org/fr/",
        "https://a.net:80/",
        "a\n://b.net/\n",
        "https://a.org/fr/" + "x9" * 20_000,
        "https://a.org/fr/",
        "https://a.org/fr/",
    ]
    return pa.table({"page_id": pa.array(range(len(urls)), pa.int64()), "url": urls})


def make_edge_case_embeddings():
    rng = random.Random(0)
    invalid_vectors = [
        None,
        [],
        [0, 0, 0],
        [1, None, 0],
        [float("nan"), 1, 1],
        [float("inf"), 1, 1],
        [1, 2],
    ]
    vectors = [*invalid_vectors, *[[1, 2, 3]] * 12, [3e38, 3e38, 0], [1e-44, 0, 0]]
    vectors += [[rng.gauss(0, 1) for _ in range(3)] for _ in range(60)]
    ids = pa.array([50 * (i - 10) for i in range(len(vectors))], pa.int64())
    return pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )
