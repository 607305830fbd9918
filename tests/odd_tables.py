"""Small test tables of edge-case rows. All data is synthetic, including the corrupted text."""

import json
import random
from datetime import datetime, timedelta, timezone

NAN, INF = float("nan"), float("inf")
START = datetime(2025, 3, 1, tzinfo=timezone.utc)
MODELS = ("recurrent", "causal", "masked")

TEXTS = [
    None,
    "",
    " \t\r\n\x1c\x85\xa0\N{IDEOGRAPHIC SPACE}",
    "<br /><br />",
    "&#39;x&amp;y&quot;z nbsp; #36;5 #146; <unk> 1 @.@ 5 a @-@ b",
    'line\\nbreak \\"quoted\\" back\\slash \\\\n',
    "&lt;br /&gt;&lt;br /&gt;glued &copy &copyright &zzq; &#x2014; &#133; &#0; &#xD800; &#99999999999; &#",
    "two&#32;&#32;spaces   and &#0000000065; more",
    "Really?! Yes!!  (((no))) a--b c_d {x}|[y] *z* ~+;/ 3.5 it's: ok… a–b—c―d e´f",
    'One. Two!\tThree?\x1fFour."Five" 3.5 end.\nGlued. \n . ! Last',
    "cafÃ© â€œquoteâ€\x9d ðŸ˜€ ð€€€ Ã Â\xa0 Â\N{HORIZONTAL ELLIPSIS} ÃƒÂ©",
    "\N{ZERO WIDTH NO-BREAK SPACE}bell\x07 nul\x00 del\x7f e\x01\N{COMBINING ACUTE ACCENT} \x0b\x0c",
    "ΟΔΥΣΣΕΥΣ ΑΣ. Σ İstanbul STRAẞE ǅ ﬁne Ångström 한국어",
    "2nd ½ x² ٣٤ Ⅷ 山目a 😀👍🏽 soft\xadhyphen zero\N{ZERO WIDTH SPACE}width \N{REPLACEMENT CHARACTER}",
    "\N{COMBINING ACUTE ACCENT} a≠b \N{GREEK QUESTION MARK} x\N{LINE SEPARATOR}y ##ab [CLS] </w>",
    "a" * 100 + " " + "a" * 101 + " " + "ab" * 700 + " aaa aaaa abab baab",
    "good plot. " * 400,
    "Same text.",
    "Same text.",
]
SENTIMENT_WORDS = {0: "bad dull slow poor", 1: "good fine great fun"}
NEUTRAL_WORDS = "the a film plot actor was is very and , . ! of to it that scene end story music time"


def _random_text(rng, sentiment):
    words = (
        (SENTIMENT_WORDS[sentiment] + " ") * 2
        + SENTIMENT_WORDS[1 - sentiment]
        + " "
        + NEUTRAL_WORDS
    )
    return " ".join(rng.choices(words.split(), k=rng.randint(1, 30)))


def _random_timestamp(rng):
    return START + timedelta(minutes=30 * rng.randint(0, 6))


def _reviews(rng):
    labels = [rng.randint(0, 1) for _ in range(len(TEXTS) + 49)]
    texts = TEXTS + [_random_text(rng, label) for label in labels[len(TEXTS) :]]
    row_numbers = [
        -5,
        0,
        2**62,
        2**62 + 1,
        2**62 + 2,
        *rng.sample(range(1, 10**6), len(texts) - 5),
    ]
    rng.shuffle(row_numbers)
    ids = [7, 12503, 12509, -1, 2**61, *range(100, 100 + len(texts) - 5)]
    train = list(zip(ids, row_numbers, labels, texts))
    test_texts = TEXTS + [_random_text(rng, index % 2) for index in range(51)]
    return train, [(90 + 2 * index, text) for index, text in enumerate(test_texts)]


def _make_review_files(rng):
    files = {
        "train/neg/7_1.txt": "corrects a stored review",
        "train/pos/9_9.txt": "ends\r\nin\rthree\nways\r\r\n",
        "train/pos/1_8.txt": "overridden",
        "train/neg/12501_2.txt": "overrides",
        "train/pos/2_8.txt": "wins, as its rivals cancel out",
        "train/neg/12502_2.txt": "twice",
        "train/neg/012502_3.txt": "twice",
        "train/pos/4_8.txt": "twice",
        "train/pos/04_8.txt": "twice",
        "train/neg/12504_1.txt": "alone in its folder",
        "train/neg/20_11.txt": "",
        "train/neg/21_0.txt": "\N{ZERO WIDTH NO-BREAK SPACE}marked",
        "train/neg/22_1.txt": None,
        "train/neg/022_1.txt": "its twin is unreadable",
        f"train/pos/{'9' * 18}_{'9' * 18}.txt": "largest",
        "test/7.txt": "twice",
        "test/07.txt": "twice",
        "test/12501.txt": "no clash with train",
    }
    invalid_paths = [
        f"test/{'9' * 19}.txt",
        *"test/1_2.txt test/٣.txt test/3.TXT test/3.txt.bak test/old/3.txt train/pos/5.txt".split(),
        *"train/neg/-5_1.txt train/Pos/5_9.txt train/5_9.txt x/test/5.txt README".split(),
        "test/5 - Copy+%20.txt",
    ]
    files |= dict.fromkeys(invalid_paths, "stray")
    for index in range(60):
        files[f"train/{('neg', 'pos')[index % 2]}/{1000 + index}_{index % 13}.txt"] = (
            _random_text(rng, index % 2)
        )
    files |= {
        f"test/{100 + index}.txt": _random_text(rng, index % 2) for index in range(12)
    }
    return [(path, body, _random_timestamp(rng)) for path, body in files.items()]


def _make_corpus(rng):
    single_line_texts = [text.replace("\n", " ") for text in TEXTS if text]
    files = {
        "blank.txt": ["", " \t", "\x1c\xa0"],
        "one document.txt": ["first", "second", "second"],
        "huge and tiny.txt": [*[f"line {index}" for index in range(120)], "", "alone"],
        "odd/100%.txt": [
            "",
            "",
            " padded\r",
            "\N{ZERO WIDTH SPACE}",
            "\r",
            "",
            *single_line_texts,
            "",
            "",
        ],
        "mixed.txt": [
            rng.choice(["", " ", _random_text(rng, 0), _random_text(rng, 1), "same"])
            for _ in range(200)
        ],
    }
    rows = []
    for name, lines in files.items():
        line_no = rng.randint(-3, 3)
        for line in lines:
            line_no += rng.choice([1] * 20 + [2, 7, 10**12])
            rows.append((name, line_no, line))
    return rows


def _make_tokenizer_tables():
    letters = "abcdefghilmnoprstuvy"
    pieces = [
        "[PAD]",
        "x",
        "[UNK]",
        "[CLS]",
        "[SEP]",
        "[MASK]",
        *letters,
        *[f"##{c}" for c in letters],
    ]
    pieces += [
        *".,!#=山σ",
        "##ς",
        "α",
        "good",
        "goo",
        "##od",
        "aa",
        "##aaa",
        "##ab",
        "plot",
        "the",
    ]
    merges = [
        "aa a",
        "a a",
        " a  b ",
        "b a",
        "ab ab",
        "lonely",
        "",
        "a b c",
        "g o",
        "o d</w>",
        "go od</w>",
    ]
    merges += ["a a</w>", "t\x1fh", "th e</w>", "g o", "A a"]
    symbols = ["<unk>", *letters, *[f"{c}</w>" for c in letters + '.,!"\\\n山😀']]
    symbols += ["aa", "ab", "good</w>", "A", " a.b "]
    return {
        "wordpiece_vocab": [(token, token_id) for token_id, token in enumerate(pieces)],
        "bpe_vocab": [(symbol, token_id) for token_id, symbol in enumerate(symbols)],
        "bpe_merges": [
            (3 * index, line) for index, line in enumerate(["p l", *merges, "f i"])
        ],
    }


def _make_predictions(rng, train, test):
    sorted_train = sorted(train, key=lambda row: row[1])
    fold_size = -(-len(train) // 5)
    targets = [
        (row[0], "val", position // fold_size, row[2])
        for position, row in enumerate(sorted_train)
    ]
    targets += [
        (row[0], "test", fold, row[0] // 2 % 2) for row in test[3:] for fold in range(5)
    ]
    targets += [
        (rng.choice([100, 101, 102, 999]), rng.choice(["val", "test", "Val"]), f, 1)
        for f in range(-1, 7)
    ]
    rows = []
    for review_id, split, fold, label in targets:
        for model in (*MODELS, "Masked"):
            for _ in range(rng.choice([0, *[1] * 12, 2, 3, 4])):
                score = rng.betavariate(1 + 2 * label, 3 - 2 * label)
                score = (
                    rng.choice([None, NAN, INF, -0.1, 1.5, 0.0, 0.5, 1.0])
                    if rng.random() < 0.1
                    else score
                )
                rows.append(
                    (review_id, model, split, fold, score, _random_timestamp(rng))
                )
    rows += [(test[0][0], model, "test", 0, 0.5, START) for model in MODELS]
    rows += [
        (test[1][0], model, "test", f, float(f), START)
        for model in MODELS[:2]
        for f in (0, 1)
    ]
    return rows + rows[::9]


def _make_logit_batches(rng):
    edge_cases = [
        None,
        [],
        [None],
        [NAN, 0.0],
        [1.0, INF],
        [1.0, 2.0, 3.0],
        [0.5, 0.5],
        [0.0],
        [3e38, -3e38],
        [9e3],
    ]
    file_keys = [
        (model, split, fold)
        for model in MODELS
        for split in ("val", "test")
        for fold in (0, 2, 4)
    ]
    rows, batch_id = [], 0
    for _ in range(7):
        for model, split, fold in [
            *file_keys,
            ("Recurrent", "val", 1),
            ("causal", "val", 9),
            ("", "a/b", -1),
        ]:
            width = 1 if model == "masked" else 2
            valid_logits = [
                [rng.uniform(-4, 4) for _ in range(width)]
                for _ in range(rng.randint(0, 5))
            ]
            batch_id += rng.choice([1, 1, 5, 10**15])
            rows.append(
                (
                    batch_id,
                    model,
                    split,
                    fold,
                    [rng.choice([e, e, rng.choice(edge_cases)]) for e in valid_logits],
                )
            )
    return [
        *rows,
        (-1, "padding", "val", 0, [None, None]),
        (-2, "broken", "val", 0, [[NAN]]),
    ]


def _make_run_logs(rng):
    edge_cases = [
        *[
            "",
            "worker lost",
            "null",
            "7",
            "{}",
            '[{"n_updates": 1}]',
            "{'n_updates': 1}",
            '{"n_updates": 1',
        ],
        '{"n_updates": 1, "va_acc": 99.9} trailing',
        '{"n_updates": 1, "va_acc": 99.9}{"n_updates": 2}',
        '{"n_updates": 1, "va_acc": 99.9}, {"n_updates": 2}',
        '{"n_updates": 1, "va_acc": 99.9}]',
        *[
            json.dumps({"n_updates": value, "va_acc": 99.9})
            for value in ("5", 5.5, None, True, NAN, 2**70)
        ],
        '{"N_UPDATES": 5}',
        '{"n_epochs": 3000000000, "va_acc": "99.9", "tr_acc": {"va_cost": 0}, "tr_cost": [1], "n_updates": 6}',
        ' {"n_updates": 3000000000, "va_acc": 70, "va_cost": -Infinity, "lr": 1, "more": {"a": [1, "}"]}}\r',
    ]
    rows = [(0, line_no + 1, line) for line_no, line in enumerate(edge_cases)]
    for run_id in range(1, 25):
        header = {
            "fold_id": rng.choice([0, 0, 1, 2, None]),
            "n_batch": 8,
            "lr": rng.choice([1, 1.0, 6.25e-5]),
        }
        header = json.dumps({**header, "lm_coef": 0.5, "n_updates": 1, "time": 1.5})
        rows += [
            (run_id, 0, line)
            for line in rng.choice([[header]] * 6 + [[header[:-1]], []])
        ]
        for line_no in rng.sample(
            range(1, 400), 150 if run_id == 1 else rng.randint(0, 6)
        ):
            record = {
                "n_epochs": 0,
                "n_updates": rng.randint(1, 999),
                "tr_cost": 0.25,
                "tr_acc": 80.5,
                "time": 2,
            }
            record["va_acc"] = rng.choice(
                [None, NAN, 0, -1.0, 50.0, 50.0, 50 + line_no // 20]
            )
            record["va_cost"] = rng.choice(
                [None, NAN, 0.5, 0.5, 0.5 - line_no // 30 / 16]
            )
            rows.append((run_id, line_no, json.dumps(record)))
    return rows + rows[::5]


def _make_training_steps(rng):
    rows = []
    for run_id, n_steps, steps_per_epoch in [(1, 150, 60), (2, 12, 3), (3, 5, 0)]:
        for step in rng.sample(range(1, n_steps + 10), n_steps):
            loss, accuracy = [
                rng.choice([None, NAN, INF, -INF, *[rng.random()] * 8])
                for _ in range(2)
            ]
            rows.append(
                (
                    run_id,
                    step,
                    step // max(steps_per_epoch, 1),
                    steps_per_epoch,
                    loss,
                    accuracy,
                    _random_timestamp(rng),
                )
            )
    return rows + rows[::4]


def _make_training_outputs(rng):
    rows = [(9, 1, 0, None, [0.0, 1.0], [1.0], [])]
    for run_id, step, slot in [
        (run, step, slot)
        for run in (1, 2)
        for step in range(1, 9)
        for slot in range(step)
    ]:
        logits = [rng.uniform(-3, 3), rng.uniform(-3, 3)]
        logits = rng.choice(
            [logits] * 8
            + [[], [1.0], [None, 1.0], [NAN, 0.0], [3e38, -3e38], [1.0] * 2, [1.0] * 3]
        )
        mask = [
            rng.choice([1.0] * 5 + [0.0] * 4 + [None, 0.5])
            for _ in range(rng.randint(1, 6))
        ]
        losses = [rng.choice([rng.random()] * 12 + [None, NAN, INF]) for _ in mask[1:]]
        losses = rng.choice([losses] * 6 + [None, losses[:-1], [*losses, 5.0]])
        rows.append(
            (
                run_id,
                step,
                slot,
                rng.choice([0, 0, 1, 1, -1, None, 2]),
                logits,
                losses,
                mask,
            )
        )
    return rows + rows[::3]


def _make_review_pairs(rng):
    long_text = "good plot " * 400
    pairs = [
        *zip(TEXTS, TEXTS[::-1]),
        *[(long_text, other) for other in (None, "", " ", "<br />", "bad", long_text)],
    ]
    pairs += [(None, long_text), ("bad", long_text)]
    splits = ["train", "val", "test"]
    labels = [0, 1, -1, None]
    return [
        (7 * index - 20, rng.choice(splits), *pair, rng.choice(labels))
        for index, pair in enumerate(pairs)
    ]


def build():
    """Return the rows of every table, keyed by table name."""
    rng = random.Random(7)
    train, test = _reviews(rng)
    return {
        "train_reviews": train,
        "test_reviews": test,
        "review_files": _make_review_files(rng),
        "corpus_lines": _make_corpus(rng),
        **_make_tokenizer_tables(),
        "predictions": _make_predictions(rng, train, test),
        "logit_batches": _make_logit_batches(rng),
        "run_logs": _make_run_logs(rng),
        "train_steps": _make_training_steps(rng),
        "train_outputs": _make_training_outputs(rng),
        "documents": [(3 * index - 6, text) for index, text in enumerate(TEXTS)],
        "labels": [
            (doc_id, rng.choice([0, 0, 1, 1, 2, None])) for doc_id in range(-9, 40)
        ],
        "review_pairs": _make_review_pairs(rng),
    }
