"""Pure-Python, character-by-character reference implementations of the text rules, used to verify the jobs."""

import collections
import functools
import html
import itertools
import re
import unicodedata

from tests.helpers import read_table_rows

Review = collections.namedtuple(
    "Review", "split review_id pos fold sentiment text tokens"
)

# Scraping artifacts and their replacements, applied in order.
MARKUP_REPLACEMENTS = (
    ("#39;", "'"),
    ("amp;", "&"),
    ("#146;", "'"),
    ("nbsp;", " "),
    ("#36;", "$"),
    ("\\n", "\n"),
    ("quot;", "'"),
    ("<br />", "\n"),
    ('\\"', '"'),
    ("<unk>", "u_n"),
    (" @.@ ", "."),
    (" @-@ ", "-"),
    ("\\", " \\ "),
)


def _decode_numeric_entity(match):
    """Decode the control characters and noncharacters that HTML5 preserves but html.unescape drops."""
    return (
        match[0]
        if html.unescape(match[0])
        else chr(int(match[1]) if match[1] else int(match[2], 16))
    )


def clean(text):
    text = text or ""
    for old, new in MARKUP_REPLACEMENTS:
        text = text.replace(old, new)
    text = re.sub("&#(?:([0-9]+)|[xX]([0-9a-fA-F]+));?", _decode_numeric_entity, text)
    return re.sub(" +", " ", html.unescape(text))


def _decode_mojibake_at(text, start):
    for length in (2, 3, 4) if text[start] in "ÂÃâð" else ():
        try:
            character = text[start : start + length].encode("cp1252").decode()
        except UnicodeError:
            continue
        if len(character) == 1:
            return character, length
    return text[start], 1


def repair(text):
    characters, start = [], 0
    while start < len(text):
        character, length = _decode_mojibake_at(text, start)
        start += length
        if character in "\t\n\r" or (
            unicodedata.category(character) != "Cc" and ord(character) != 0xFEFF
        ):
            characters.append(character)
    return unicodedata.normalize("NFC", "".join(characters))


def standardize(text):
    text = text.translate(
        {0x2013: "-", 0x2014: "-", 0x2015: "-", 0x2026: "...", 0xB4: "'"}
    )
    runs = [
        "".join(run) for _, run in itertools.groupby(text.replace("<br /><br />", ""))
    ]
    spaced = "".join(
        f" {run} " if run[0] in '\\-~!";?+,)(/*[]}{|_' else run for run in runs
    )
    runs = ["".join(run) for _, run in itertools.groupby(spaced, str.isspace)]
    return "".join(
        " \n " if "\n" in run else " " if run.isspace() else run for run in runs
    ).strip()


def split_sentences(text):
    text, sentences = text.replace("\n", ""), [""]
    for character, next_character in zip(text, text[1:] + "x"):
        sentences[-1] += character
        if character in ".!?" and next_character.isspace():
            sentences.append("")
    return [sentence.strip() for sentence in sentences if sentence.strip()]


def words(text):
    tokens = []
    for category, run in itertools.groupby(
        text.lower(), lambda c: unicodedata.category(c)[0]
    ):
        tokens += (
            ["".join(run)]
            if category in "LN"
            else [c for c in run if c == "\n" or not c.isspace()]
        )
    return tokens


def _segment_word(word, vocabulary, prefix=""):
    for end in range(len(word), 0, -1):
        if prefix + word[:end] in vocabulary:
            return [
                prefix + word[:end],
                *(_segment_word(word[end:], vocabulary, "##") if word[end:] else []),
            ]
    return [None]


def pieces(text, vocabulary):
    category = unicodedata.category
    text = "".join(
        c for c in text if c in "\t\n\r" or (category(c)[0] != "C" and ord(c) != 0xFFFD)
    )
    spaced, tokens = [], []
    for c in unicodedata.normalize("NFD", text.lower()):
        is_punct_or_cjk = (
            category(c)[0] == "P"
            or (32 < ord(c) < 127 and not c.isalnum())
            or 0x4E00 <= ord(c) <= 0x9FFF
        )
        spaced.append("" if category(c) == "Mn" else f" {c} " if is_punct_or_cjk else c)
    for word in "".join(spaced).split():
        subwords = _segment_word(word, vocabulary) if len(word) <= 100 else [None]
        tokens += ["[UNK]"] if None in subwords else subwords
    return tokens


def piece_ids(text, vocabulary):
    return [vocabulary[piece] for piece in pieces(text, vocabulary)]


def symbols(word, ranks):
    """Return a word's BPE symbols, applying each merge as a string replacement on delimited symbols."""
    wrap = "\x1e{}\x1f".format
    parts = [*word[:-1], word[-1] + "</w>"]
    while merges := [pair for pair in itertools.pairwise(parts) if pair in ranks]:
        left, right = min(merges, key=ranks.get)
        merged = "".join(map(wrap, parts)).replace(
            wrap(left) + wrap(right), wrap(left + right)
        )
        parts = merged[1:-1].split("\x1f\x1e")
    return parts


@functools.cache
def merge_ranks(folder):
    lines = [
        line.split() for _, line in sorted(read_table_rows(folder, "bpe_merges"))[1:-1]
    ]
    return {
        tuple(fields): rank for rank, fields in enumerate(lines) if len(fields) == 2
    }


@functools.cache
def reviews(folder):
    """Return all reviews with cleaned text, train before test, in row order within each split."""
    train = sorted(read_table_rows(folder, "train_reviews"), key=lambda row: row[1])
    fold_size = -(-len(train) // 5)
    rows = [
        ("train", i, pos, pos // fold_size, label, text)
        for pos, (i, _, label, text) in enumerate(train)
    ]
    test = sorted(read_table_rows(folder, "test_reviews"))
    rows += [("test", i, pos, None, None, text) for pos, (i, text) in enumerate(test)]
    return [Review(*row, clean(text), words(clean(text))) for *row, text in rows]


def reviews_in_split(folder, fold, split):
    def get_split(review):
        return (
            "test" if review.fold is None else "val" if review.fold == fold else "train"
        )

    return [review for review in reviews(folder) if get_split(review) == split]


def count_words(some_reviews):
    return collections.Counter(
        token for review in some_reviews for token in review.tokens
    )


@functools.cache
def vocabulary(folder, fold):
    counts = count_words(reviews_in_split(folder, fold, "train"))
    frequent_words = sorted(
        (word for word in counts if counts[word] >= 10),
        key=lambda word: (-counts[word], word),
    )
    return {word: word_id for word_id, word in enumerate(frequent_words, start=1)}


@functools.cache
def encoded(folder):
    """Return each review paired with its BPE token IDs."""
    bpe_vocab = dict(read_table_rows(folder, "bpe_vocab"))
    ranks = merge_ranks(folder)
    encode_word = functools.cache(
        lambda word: [bpe_vocab.get(symbol, 0) for symbol in symbols(word, ranks)]
    )
    return [
        (
            r,
            [
                token_id
                for word in words(standardize(repair(r.text)))
                for token_id in encode_word(word)
            ],
        )
        for r in reviews(folder)
    ]


def padded(values, length, pad_value=0):
    return [*values, *[pad_value] * (length - len(values))]
