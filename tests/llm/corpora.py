"""Small synthetic test corpora covering edge cases."""

from collections.abc import Iterable, Sequence
from functools import cache
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from riskframe.llm.tokenizer_files import resolve_tokenizer_path
from tests.support import frame, read_rows, get_sample_data_path

Row = tuple[int | None, str | None]

WORD_TOKENIZER_PATH = resolve_tokenizer_path("word_bpe_49k.json")
BYTE_TOKENIZER_PATH = resolve_tokenizer_path("byte_bpe_50k.json")
BYTE_RANKS_PATH = resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "x",
    "Two words",
    "exactly four words here",
    "EXACTLY  four\twords\nhere",
    "123 456.789, -- !!!",
    "It's the dog's, isn't it? They'VE 'll ''s",
    "trailing spaces   ",
    "\n\n\nleading lines.\n\n",
    "no break  space\u0085next line\u3000wide \x1c\x1f separators",
    "ÉTÉ Ǆ İstanbul ΟΔΥΣΣΕΥΣ ẞ ﬁne ªºµ",
    "é composed é J\u030c \u0301alone",
    "汉字没有空格的文本。日本語のテキスト、한국어",
    "🙂🙂 \U0001f468\u200d\U0001f469\u200d\U0001f467 \U0010ffff \x00 nul",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "a" * 5001,
    "ab" * 700 + " " * 300 + "." * 200,
    " ".join(f"word{n % 977} and" for n in range(30_000)),
)

# Column names that the operators use internally.
_CONFLICTING_COLUMN_NAMES = (
    "a b bits block carried cell component_id content count digest fingerprint group_size held_out host ids "
    "is_query keep_id kept lang_pred language length mask n_tokens offset part parts phase piece prediction prefix "
    "rank rare row row_key rows salt score sequence_id shard start vector word"
).split()
_FRAGMENTS = (
    *" \n\t.,'sa1",
    "  ",
    "'ll",
    "The",
    "é",
    "É",
    " ",
    " ",
    "\u0301",
    "-",
    "字",
    "<|endoftext|>",
)


def make_edge_case_rows() -> list[Row]:
    """Return the edge-case texts plus a duplicate text, a duplicate row, a duplicate ID, null IDs and extreme IDs."""
    rows = list(enumerate(EDGE_CASE_TEXTS))
    rows += [(100, EDGE_CASE_TEXTS[9]), rows[6], (5, "same id")]
    return [*rows, (None, "no id"), (None, "x"), (2**63 - 1, "z"), (-7, "y")]


def sample_rows(dataset_name: str = "sf0.001") -> list[Row]:
    return [
        (row["doc_id"] + 1000, row["text"])
        for row in read_rows(get_sample_data_path(dataset_name), "documents")
    ]


def generate_random_texts(n: int) -> list[str]:
    """Generate short texts that mix whitespace, punctuation and letters in random order."""
    rng = Random(11)
    return ["".join(rng.choices(_FRAGMENTS, k=rng.randrange(12))) for _ in range(n)]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Build a DataFrame from ``rows``, adding every operator-internal column name to expose collisions."""
    df = frame(spark, schema, rows)
    return df.withColumns(
        {
            name: lit("extra")
            for name in _CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def encode_with_reference_tokenizer(
    text: str | None, path: str = WORD_TOKENIZER_PATH
) -> list[int]:
    return _load_tokenizer(path).encode(text or "", add_special_tokens=False).ids


def split_lowercase_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


@cache
def _load_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)
