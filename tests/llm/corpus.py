"""Small test corpora. All texts, including the insults, are synthetic."""

import random
import re
import zlib

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "ka": ["ka", "ki", "ku", "ta", "ti", "to", "na", "mi"],
    "sv": ["sve", "str", "öm", "berg", "lund", "ång", "fjä", "ll"],
    "zh": ["жи", "ва", "ло", "ст", "ра", "ну"],
}

# Names of the operators' intermediate and output columns, used to test for name collisions.
CONFLICTING_COLUMNS = [
    *(
        "choice",
        "found",
        "language",
        "spans",
        "member",
        "group",
        "score",
        "size",
        "block",
        "role",
        "label",
    ),
    *(
        "fingerprint",
        "component_id",
        "features",
        "host",
        "words",
        "start",
        "payload",
        "digest",
        "rank",
    ),
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two  WORDS",
    "12 34 -- ?!",
    "ÉCOLE École école İstanbul ß",
    "no break space \x00nul \x1cfile \x85next",
    "😀 emoji 😀",
    "same same same same same same",
]


def generate_text(seed, num_words, language="ka"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def documents(spark, texts, langs=("ka",), sources=("web",)):
    """Create a documents DataFrame with IDs starting at 0, assigning languages and sources round-robin."""
    rows = [
        (i, text, langs[i % len(langs)], sources[i % len(sources)], len(text or ""))
        for i, text in enumerate(texts)
    ]
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def create_df(spark, rows, schema):
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def add_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def tokenize_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(
        pattern, re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )


def is_in_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds == 0
