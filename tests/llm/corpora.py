"""Small synthetic corpora and reference implementations of the operators."""

import functools
import random
from collections import Counter

from tokenizers import Tokenizer

from gaugecast.llm.jobs import TOKENIZER_FILE
from gaugecast.llm.tokenizing import resolve_vocabulary_path
from gaugecast.session import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "it's  they'll\t\tgo   \n\n 12,345.6 don't'S",
    "tail space ",
    "a  b   c　　d \x85e \x1c\x1c f\x00g",
    "Émile İSTANBUL ßẞ 漢字かな 🙂🙂 é",
    "<|endoftext|> is only text here",
    "\r\n\x0b\x0c",
    "a" * 3001,
]

# Names that collide with the operators' temporary and output columns.
COLLIDING_COLUMN_NAMES = (
    "record content tag bucket rank size hash line position keep kept score shard start length token_ids node "
    "component_id checksum _0 odd.name"
).split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki la me ni pa re sa te vi wa ye".split()
    words = (
        "".join(rng.choices(syllables, range(18, 0, -1), k=rng.choice([1, 2, 2, 3])))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


def make_edge_case_rows(texts: list) -> list[tuple]:
    """Assign unique ids to `texts` and EDGE_CASE_TEXTS, then append a duplicate row, a duplicate id and null ids."""
    rows = [
        (3 * index - 7, text) for index, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    return [
        *rows,
        rows[0],
        (rows[1][0], "another text under a repeated id"),
        (None, rows[2][1]),
        (None, None),
    ]


def documents(spark, rows: list[tuple], n_partitions: int = 3):
    """Build a (`doc_id`, `text`) DataFrame with an extra column for each of COLLIDING_COLUMN_NAMES."""
    docs_df = create_small_dataframe(
        spark, rows, "doc_id long, text string"
    ).repartition(n_partitions)
    return docs_df.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in COLLIDING_COLUMN_NAMES]
    )


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def tokenizer_path() -> str:
    return resolve_vocabulary_path(TOKENIZER_FILE)


@functools.cache
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(text: str | None, path: str | None = None) -> list[int]:
    """Return the token ids that the `tokenizers` library produces for the whole text."""
    return (
        _tokenizer(path or tokenizer_path())
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def reference_connected_components(edges: list[tuple]) -> dict:
    """Map each node in `edges` to the smallest node id in its connected component."""
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
