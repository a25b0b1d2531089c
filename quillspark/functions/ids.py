"""Server-side ids for typed submissions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_LENGTH = 12


def _base36_hash(*parts: Column, salt: str = "") -> Column:
    key = F.concat_ws("\u001f", F.lit(salt), *[p.cast("string") for p in parts])
    # 15 hex digits are 60 bits, which fit in 12 base-36 digits.
    digits = F.lower(F.conv(F.substring(F.sha2(key, 256), 1, 15), 16, 36))
    return F.lpad(digits, ID_LENGTH, "0")


def passage_id(request_id: Column, seq: Column, client_id: Column | None = None) -> Column:
    """A 12-character [a-z0-9] id that depends only on (request_id, seq).

    Retries and replays of a request therefore get the same ids.  Should the hash ever equal
    the client's own id, a second salted hash is used, so a client id is never reused.
    """
    first = _base36_hash(request_id, seq)
    if client_id is None:
        return first
    return F.when(F.coalesce(first == client_id, F.lit(False)), _base36_hash(request_id, seq, salt="1")).otherwise(first)
