"""Text expressions: line ends, the model input string, token counts, safe file ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quillspark.schemas import SEP_TOKEN

# Characters that separate tokens: space, tab, LF and CR (a vertical tab is a token character).
TOKEN_PATTERN = "[^ \\t\\n\\r]+"
# White space of any kind, as normalisation may turn it into spaces.
ANY_SPACE = "[\\s\\p{Z}\\x0B\\x85\\x1C-\\x1F]"
EDGE_SPACE_PATTERN = "\\A[ \\t\\n\\r]+|[ \\t\\n\\r]+\\z"
# Essay ids that are safe as file names.
SAFE_ID_PATTERN = "\\A[A-Za-z0-9_-]+\\z"


def normalize_newlines(text: Column) -> Column:
    """CRLF, then every remaining lone CR, becomes LF (as a text-mode read does)."""
    return F.regexp_replace(text, "\\r\\n?", "\n")


def first_words(text: Column, n: int) -> Column:
    """The text up to the end of its ``n``-th word.

    A word ends at a token separator and holds more than white space of any kind, so that a
    tokenizer which cuts text at separators makes at least one token of it.
    """
    return F.regexp_extract(text, f"\\A(?:{ANY_SPACE}*+[^{ANY_SPACE[1:]}++{TOKEN_PATTERN[:-1]}*+){{0,{n}}}+{ANY_SPACE}*+", 0)


def model_input(passage: Column, essay: Column) -> Column:
    """The single model input: passage, a space, the separator token, a space, the essay.

    ``concat`` keeps a null part null, so a missing passage or essay never turns into ''.
    """
    return F.concat(passage, F.lit(f" {SEP_TOKEN} "), essay)


def input_sha(passage: Column, essay: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 model input; the key that tells a result is current."""
    return F.sha2(model_input(passage, essay), 256)


def token_count(text: Column) -> Column:
    """Number of maximal runs of characters other than space, tab, LF and CR."""
    return F.regexp_count(text, F.lit(TOKEN_PATTERN))


def strip_edges(text: Column) -> Column:
    """Remove leading and trailing space, tab, CR and LF."""
    return F.regexp_replace(text, EDGE_SPACE_PATTERN, "")


def is_safe_id(essay_id: Column) -> Column:
    """True when the id may become a file name: letters, digits, '-' and '_' only."""
    return F.coalesce(essay_id.rlike(SAFE_ID_PATTERN), F.lit(False))
